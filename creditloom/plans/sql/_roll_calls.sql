-- Each member's attendance rows in order. Consecutive misses share a value of streak.
WITH ordered AS (
    SELECT
        member_id,
        meeting_date,
        coalesce(present = 0, false) AS missed,
        row_number() OVER (
            PARTITION BY member_id ORDER BY meeting_date NULLS LAST, meeting_id, present NULLS LAST
        ) AS place
    FROM attendance_records
    JOIN meeting_records ON id = meeting_id
    WHERE member_id IS NOT NULL
)
SELECT *, place - row_number() OVER (PARTITION BY member_id, missed ORDER BY place) AS streak
FROM ordered
