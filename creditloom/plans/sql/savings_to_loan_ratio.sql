-- The share of each loan that its borrower's savings would cover.
-- uses: savings_account_features
SELECT
    id AS loan_id,
    round_even(round(1e4 * savings_balance, 4) / nullif(sanctioned_amount, 0), 0) / 1e4
        AS savings_to_loan_ratio
FROM loan_accounts
LEFT JOIN savings_account_features USING (member_id)
