-- Loans and installments by status.
SELECT 'loan_accounts' AS table_name, status, count(*) AS row_count
FROM loan_accounts
GROUP BY status
UNION ALL
SELECT 'loan_installments', status, count(*)
FROM loan_installments
GROUP BY status
