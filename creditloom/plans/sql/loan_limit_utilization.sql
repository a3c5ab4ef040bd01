-- Each loan against the most that its borrower could be lent.
-- uses: savings_account_features
SELECT
    id AS loan_id,
    least(max_loan_amount, thrift_eligibility_multiplier * greatest(savings_balance, 0))
        AS loan_limit,
    100 * sanctioned_amount / nullif(loan_limit, 0) AS loan_limit_utilization_pct,
    coalesce(sanctioned_amount > loan_limit, false)::INTEGER AS over_limit
FROM loan_accounts
LEFT JOIN savings_account_features USING (member_id)
