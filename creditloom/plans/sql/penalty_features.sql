-- The number of each member's fines, and whether one is recent.
-- uses: _extract
SELECT
    member_id,
    count(*) AS penalty_count,
    coalesce(bool_or(cycle_month >= as_of - INTERVAL 90 DAY), false)::INTEGER AS recent_penalty_flag
FROM penalty_applied, _extract
WHERE member_id IS NOT NULL
GROUP BY member_id
