-- Delay and on-time share of all payments on the borrower's earlier loans.
-- uses: _prior_loans, _payments
SELECT
    l.loan_id,
    round_even(100 * sum(delay) / count(delay), 0) / 100 AS avg_installment_delay_days,
    round_even(1e4 * sum(on_time) / count(on_time), 0) / 1e4 AS pct_ontime_installments
FROM _prior_loans l
LEFT JOIN _payments p ON p.loan_id = l.prior_id
GROUP BY l.loan_id
