-- Number, recency and duration of the borrower's earlier closed loans.
-- uses: _prior_loans
WITH pairs AS (
    SELECT
        *,
        lower(prior_status) = 'closed' AS closed,
        CASE WHEN closed THEN prior_updated_at END AS closed_at,
        floor((epoch_us(closed_at) - epoch_us(prior_disbursed_at)) / 86400e6) AS days_open
    FROM _prior_loans
)
SELECT
    loan_id,
    count(*) FILTER (closed) AS completed_loans_count,
    floor((epoch_us(disbursed_at) - epoch_us(max(closed_at))) / 86400e6)::BIGINT
        AS days_since_last_loan_closed,
    round_even(100 * sum(days_open) / count(days_open), 0) / 100 AS avg_prior_loan_duration
FROM pairs
GROUP BY loan_id, disbursed_at
