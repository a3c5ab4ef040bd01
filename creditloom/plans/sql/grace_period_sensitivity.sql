-- The default rate under a grace period of 5 days and of 30.
-- uses: _extract
SELECT
    grace_days,
    count(i.id) AS labelled,
    count(i.id) FILTER (paid_at IS NULL OR paid_at > due_date + to_days(grace_days)) AS defaults,
    defaults / nullif(labelled, 0) AS default_rate,
    count(i.id) FILTER (
        paid_at > due_date + INTERVAL 5 DAY AND paid_at <= due_date + to_days(grace_days)
    ) AS cured
FROM (SELECT unnest([5, 30]) AS grace_days, as_of FROM _extract)
LEFT JOIN loan_installments i ON installment_number = 1 AND due_date + to_days(grace_days) < as_of
GROUP BY grace_days
