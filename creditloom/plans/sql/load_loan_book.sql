-- The rows, columns and null cells of each table.
WITH counts(table_name, row_count, filled) AS (
    SELECT 'members', (SELECT count(*) FROM members), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM members)
    UNION ALL
    SELECT 'loan_accounts', (SELECT count(*) FROM loan_accounts), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM loan_accounts)
    UNION ALL
    SELECT 'loan_installments', (SELECT count(*) FROM loan_installments), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM loan_installments)
    UNION ALL
    SELECT 'loan_ageing_snapshot', (SELECT count(*) FROM loan_ageing_snapshot), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM loan_ageing_snapshot)
    UNION ALL
    SELECT 'savings_accounts', (SELECT count(*) FROM savings_accounts), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM savings_accounts)
    UNION ALL
    SELECT 'savings_transactions', (SELECT count(*) FROM savings_transactions), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM savings_transactions)
    UNION ALL
    SELECT 'penalty_applied', (SELECT count(*) FROM penalty_applied), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM penalty_applied)
    UNION ALL
    SELECT 'meeting_records', (SELECT count(*) FROM meeting_records), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM meeting_records)
    UNION ALL
    SELECT 'attendance_records', (SELECT count(*) FROM attendance_records), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM attendance_records)
    UNION ALL
    SELECT 'kyc_submissions', (SELECT count(*) FROM kyc_submissions), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM kyc_submissions)
    UNION ALL
    SELECT 'loan_guarantors', (SELECT count(*) FROM loan_guarantors), [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM loan_guarantors)
    UNION ALL
    SELECT
        'guarantor_exposure_snapshots',
        (SELECT count(*) FROM guarantor_exposure_snapshots),
        [*COLUMNS(*)]
    FROM (SELECT count(COLUMNS(*)) FROM guarantor_exposure_snapshots)
)
SELECT
    table_name,
    row_count,
    len(filled)::INTEGER AS column_count,
    (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counts
