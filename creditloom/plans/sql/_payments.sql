-- Each paid installment: whether it was on time, and the whole days by which it was late.
SELECT
    loan_id,
    paid_at,
    coalesce(paid_at <= due_date, false)::INTEGER AS on_time,
    CASE
        WHEN paid_at < due_date THEN 0
        ELSE floor((epoch_us(paid_at) - epoch_us(due_date)) / 86400e6)::BIGINT
    END AS delay
FROM loan_installments
WHERE paid_at IS NOT NULL
