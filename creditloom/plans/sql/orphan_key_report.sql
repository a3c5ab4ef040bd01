-- Null, unmatched and matched keys of each link between tables.
WITH keys(child_table, child_column, parent_table, key, found) AS (
    SELECT 'loan_accounts', 'member_id', 'members',
        c.member_id, p.id
    FROM loan_accounts c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'savings_accounts', 'member_id', 'members',
        c.member_id, p.id
    FROM savings_accounts c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'attendance_records', 'member_id', 'members',
        c.member_id, p.id
    FROM attendance_records c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'kyc_submissions', 'member_id', 'members',
        c.member_id, p.id
    FROM kyc_submissions c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'penalty_applied', 'member_id', 'members',
        c.member_id, p.id
    FROM penalty_applied c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'loan_ageing_snapshot', 'member_id', 'members',
        c.member_id, p.id
    FROM loan_ageing_snapshot c LEFT JOIN members p ON p.id = c.member_id
    UNION ALL
    SELECT 'loan_guarantors', 'guarantor_member_id', 'members',
        c.guarantor_member_id, p.id
    FROM loan_guarantors c LEFT JOIN members p ON p.id = c.guarantor_member_id
    UNION ALL
    SELECT 'guarantor_exposure_snapshots', 'guarantor_member_id', 'members',
        c.guarantor_member_id, p.id
    FROM guarantor_exposure_snapshots c LEFT JOIN members p ON p.id = c.guarantor_member_id
    UNION ALL
    SELECT 'loan_installments', 'loan_id', 'loan_accounts',
        c.loan_id, p.id
    FROM loan_installments c LEFT JOIN loan_accounts p ON p.id = c.loan_id
    UNION ALL
    SELECT 'loan_guarantors', 'loan_account_id', 'loan_accounts',
        c.loan_account_id, p.id
    FROM loan_guarantors c LEFT JOIN loan_accounts p ON p.id = c.loan_account_id
    UNION ALL
    SELECT 'loan_ageing_snapshot', 'loan_account_id', 'loan_accounts',
        c.loan_account_id, p.id
    FROM loan_ageing_snapshot c LEFT JOIN loan_accounts p ON p.id = c.loan_account_id
    UNION ALL
    SELECT 'savings_transactions', 'savings_account_id', 'savings_accounts',
        c.savings_account_id, p.id
    FROM savings_transactions c LEFT JOIN savings_accounts p ON p.id = c.savings_account_id
    UNION ALL
    SELECT 'attendance_records', 'meeting_id', 'meeting_records',
        c.meeting_id, p.id
    FROM attendance_records c LEFT JOIN meeting_records p ON p.id = c.meeting_id
)
SELECT
    child_table,
    child_column,
    parent_table,
    count(*) - count(key) AS null_rows,
    count(key) - count(found) AS orphan_rows,
    count(found) AS matched_rows,
    count(DISTINCT key) FILTER (found IS NULL) AS orphan_keys
FROM keys
GROUP BY child_table, child_column, parent_table
