-- Delay and on-time share of the payments that the borrower had made before each payout.
-- uses: _prior_loans, _payments
SELECT
    l.loan_id,
    round_even(100 * sum(delay) / count(delay), 0) / 100 AS avg_installment_delay_days,
    round_even(1e4 * sum(on_time) / count(on_time), 0) / 1e4 AS pct_ontime_installments
FROM _prior_loans l
LEFT JOIN _payments p ON p.loan_id = l.prior_id AND p.paid_at < l.disbursed_at
WHERE l.disbursed_at IS NOT NULL
GROUP BY l.loan_id
