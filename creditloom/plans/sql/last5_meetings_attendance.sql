-- Each member's attendance at the five latest meetings of any group.
WITH latest AS (
    SELECT id
    FROM meeting_records
    WHERE group_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY meeting_date DESC NULLS FIRST, id DESC
    ) <= 5
)
SELECT member_id, coalesce(sum(present), 0)::BIGINT AS last5_meetings_attendance
FROM attendance_records
JOIN latest ON id = meeting_id
WHERE member_id IS NOT NULL
GROUP BY member_id
