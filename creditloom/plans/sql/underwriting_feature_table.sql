-- Each label with the features of its loan as they stood at the payout.
-- uses: fpd_label, loan_product_features, prior_loan_count, savings_features_at_disbursal
-- uses: ageing_features_at_disbursal, repayment_history_at_disbursal
-- uses: attendance_features_at_disbursal, group_default_rate_at_disbursal
-- uses: branch_features_at_disbursal, guarantor_features_at_disbursal
WITH terms AS (
    SELECT
        installment_id, loan_id, disbursed_at, loan_cycle, sanctioned_amount, num_installments,
        loan_to_max_ratio, collateral_coverage_ratio, fpd
    FROM fpd_label
    JOIN loan_product_features USING (loan_id)
    JOIN loan_accounts ON id = loan_id
)
SELECT * EXCLUDE (fpd, member_count, defaulted_members), fpd
FROM terms
JOIN prior_loan_count USING (loan_id)
JOIN savings_features_at_disbursal USING (loan_id)
JOIN ageing_features_at_disbursal USING (loan_id)
JOIN repayment_history_at_disbursal USING (loan_id)
JOIN attendance_features_at_disbursal USING (loan_id)
JOIN group_default_rate_at_disbursal USING (loan_id)
JOIN branch_features_at_disbursal USING (loan_id)
JOIN guarantor_features_at_disbursal USING (loan_id)
