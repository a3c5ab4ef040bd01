-- Each group's size and age, and whether it still meets.
-- uses: _extract
WITH last_meetings AS (
    SELECT group_id, max(meeting_date) AS last_meeting_date
    FROM meeting_records, _extract
    WHERE meeting_date < as_of
    GROUP BY group_id
)
SELECT
    group_id,
    count(*) AS group_size,
    floor((epoch_us(as_of) - epoch_us(min(created_at))) / 86400e6 / 30)::BIGINT AS group_age_months,
    last_meeting_date,
    coalesce(last_meeting_date >= as_of - INTERVAL 90 DAY, false)::INTEGER AS group_is_active
FROM _extract, members
LEFT JOIN last_meetings USING (group_id)
WHERE group_id IS NOT NULL
GROUP BY group_id, last_meeting_date, as_of
