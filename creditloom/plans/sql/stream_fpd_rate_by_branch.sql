-- The default rate of each branch and due month.
-- uses: fpd_label
SELECT
    branch_id,
    date_trunc('month', due_date)::TIMESTAMP AS due_month,
    count(*) AS labelled,
    sum(fpd)::BIGINT AS defaults,
    avg(fpd) AS default_rate
FROM fpd_label
LEFT JOIN loan_accounts ON id = loan_id
GROUP BY branch_id, due_month
