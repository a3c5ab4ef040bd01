-- Each loan's amount against its product's terms and its collateral.
SELECT
    id AS loan_id,
    round_even(sanctioned_amount / nullif(max_loan_amount, 0), 4) AS loan_to_max_ratio,
    round_even(max_loan_amount - sanctioned_amount, 2) AS sanctioned_vs_max_diff,
    round_even(roi_tier_1_rate * sanctioned_amount, 2) AS interest_burden,
    coalesce(round_even(collateral_value / nullif(sanctioned_amount, 0), 4), 0)
        AS collateral_coverage_ratio
FROM loan_accounts
