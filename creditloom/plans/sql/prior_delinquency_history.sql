-- Non-performing earlier loans of the borrower, and the most ever overdue on one.
-- uses: _prior_loans
SELECT
    l.loan_id,
    count(DISTINCT a.loan_account_id) FILTER (
        a.member_id = l.member_id AND npa_classification IS DISTINCT FROM 'standard'
    ) AS prior_npa_loan_count,
    coalesce(
        max(
            coalesce(overdue_0_30, 0) + coalesce(overdue_31_60, 0) + coalesce(overdue_61_90, 0)
            + coalesce(overdue_91_180, 0) + coalesce(overdue_181_365, 0)
            + coalesce(overdue_365_plus, 0)
        ) FILTER (a.loan_account_id IS NOT NULL),
        0
    ) AS max_overdue_amount_ever
FROM _prior_loans l
LEFT JOIN loan_ageing_snapshot a ON a.loan_account_id = l.prior_id
GROUP BY l.loan_id
