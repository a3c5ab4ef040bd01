-- The latest known state of each member's identity checks.
WITH checks AS (
    SELECT
        *,
        floor((epoch_us(reviewed_at) - epoch_us(created_at)) / 86400e6)::BIGINT AS days_to_review,
        row_number() OVER (PARTITION BY member_id ORDER BY created_at NULLS LAST, id) AS place
    FROM kyc_submissions
    WHERE member_id IS NOT NULL
)
SELECT
    member_id,
    arg_max(reviewed_at, place) FILTER (reviewed_at IS NOT NULL) AS kyc_approved_at,
    arg_max(c.status, place) FILTER (c.status IS NOT NULL) AS kyc_status,
    arg_max(days_to_review, place) FILTER (days_to_review IS NOT NULL) AS kyc_days_to_review,
    count(*) AS kyc_attempt_count,
    count(*) FILTER (lower(c.status) = 'rejected') AS kyc_rejected_count,
    floor((epoch_us(kyc_approved_at) - epoch_us(m.created_at)) / 86400e6)::BIGINT
        AS days_registration_to_kyc_approval
FROM checks c
LEFT JOIN members m ON m.id = member_id
GROUP BY member_id, m.created_at
