-- Each member's attendance rate overall and in the last 180 days.
-- uses: _extract
WITH calls AS (
    SELECT
        member_id,
        (present > 0)::INTEGER AS came,
        meeting_date >= as_of - INTERVAL 180 DAY AS recent
    FROM _extract, attendance_records
    JOIN meeting_records ON id = meeting_id
    WHERE member_id IS NOT NULL
)
SELECT
    member_id,
    count(came) AS marked_meetings,
    count(came) FILTER (recent) AS recent_marked_meetings,
    avg(came) AS attendance_rate,
    avg(came) FILTER (recent) AS recent_attendance_rate,
    recent_attendance_rate - attendance_rate AS attendance_trend
FROM calls
GROUP BY member_id
