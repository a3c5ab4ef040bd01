-- The first-payment default label of each first installment whose grace period is over.
-- uses: _extract
SELECT
    id AS installment_id,
    loan_id,
    due_date,
    paid_at,
    due_date + INTERVAL 5 DAY AS fpd_deadline,
    (paid_at IS NULL OR paid_at > fpd_deadline)::INTEGER AS fpd
FROM loan_installments, _extract
WHERE installment_number = 1 AND fpd_deadline < as_of
