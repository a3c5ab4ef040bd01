-- How soon, how often and at what intervals each member borrows.
-- uses: _extract
WITH payouts AS (
    SELECT
        member_id,
        disbursed_at,
        lag(disbursed_at) OVER (PARTITION BY member_id ORDER BY disbursed_at) AS previous
    FROM loan_accounts
    WHERE member_id IS NOT NULL AND disbursed_at IS NOT NULL
)
SELECT
    member_id,
    count(*) AS total_loans,
    floor((epoch_us(min(disbursed_at)) - epoch_us(m.created_at)) / 86400e6)::BIGINT
        AS days_to_first_loan,
    avg(floor((epoch_us(disbursed_at) - epoch_us(previous)) / 86400e6)::BIGINT)
        AS avg_loan_gap_days,
    count(*) / (nullif(floor((epoch_us(as_of) - epoch_us(m.created_at)) / 86400e6), 0) / 365)
        AS loan_frequency_per_year
FROM _extract, payouts
LEFT JOIN members m ON m.id = member_id
GROUP BY member_id, m.created_at, as_of
