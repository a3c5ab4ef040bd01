-- Each member's longest and current run of missed meetings.
-- uses: _roll_calls
WITH streaks AS (
    SELECT member_id, count(*) FILTER (missed) AS misses, max(place) AS last_place
    FROM _roll_calls
    GROUP BY member_id, missed, streak
)
SELECT
    member_id, max(misses) AS max_consecutive_missed, arg_max(misses, last_place) AS current_missed
FROM streaks
GROUP BY member_id
