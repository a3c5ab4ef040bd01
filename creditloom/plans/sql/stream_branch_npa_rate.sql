-- Each branch's non-performing ageing rows and loans.
SELECT
    branch_id,
    count(*) AS ageing_rows,
    count(*) FILTER (npa_classification IS DISTINCT FROM 'standard') AS npa_rows,
    npa_rows / ageing_rows AS branch_npa_rate,
    count(DISTINCT loan_account_id) FILTER (npa_classification IS DISTINCT FROM 'standard')
        AS npa_loans
FROM loan_ageing_snapshot
WHERE branch_id IS NOT NULL
GROUP BY branch_id
