-- Each label with the features of all eight domains.
-- uses: fpd_label, loan_product_features, member_profile_features, member_borrowing_features
-- uses: prior_loan_count, savings_account_features, savings_to_loan_ratio, penalty_features
-- uses: savings_flow_features, savings_activity_features, deposit_growth_trend
-- uses: last5_meetings_attendance, max_consecutive_missed, group_default_rate
-- uses: group_repayment_rate, group_stability_ratio, kyc_member_features, kyc_loan_timing
-- uses: guarantor_features, branch_features, member_ageing_features, prior_repayment_history
-- uses: prior_delinquency_history, prior_closure_history
SELECT
    installment_id, loan_id,

    loan_cycle, sanctioned_amount, num_installments, is_collateral_based, collateral_value,
    loan_to_max_ratio, roi_tier_1_rate, thrift_eligibility_multiplier, sanctioned_vs_max_diff,
    interest_burden, coalesce(collateral_coverage_ratio, 0) AS collateral_coverage_ratio,

    member_age, member_tenure, is_aadhar_verified, gender, occupation, caste_category,
    marital_status, days_to_first_loan, coalesce(prior_loan_count, 0) AS prior_loan_count,
    avg_loan_gap_days, loan_frequency_per_year,

    savings_balance, savings_tenure_months, savings_to_loan_ratio,
    coalesce(penalty_count, 0) AS penalty_count,
    coalesce(recent_penalty_flag, 0) AS recent_penalty_flag, avg_monthly_deposit,
    coalesce(deposit_consistency_months, 0) AS deposit_consistency_months,
    days_since_last_savings_txn, deposit_growth_trend, deposit_to_withdrawal_ratio,
    inactive_savings_months,

    coalesce(last5_meetings_attendance, 0) AS last5_meetings_attendance,
    coalesce(max_consecutive_missed, 0) AS max_consecutive_missed, group_default_rate,
    group_avg_repayment_rate, group_stability_ratio,

    kyc_status, kyc_attempt_count, kyc_days_to_review, days_registration_to_kyc_approval,
    kyc_rejected_count, days_kyc_to_loan_sanction,
    coalesce(kyc_completed_before_loan, 0) AS kyc_completed_before_loan,

    coalesce(guarantor_count, 0) AS guarantor_count, avg_guarantor_burden_tier,
    total_contingent_liability, guarantors_with_overdue, has_circular_guarantee,
    avg_active_guarantees_per_guar,

    branch_type, branch_npa_rate, branch_avg_sanctioned_amount, branch_avg_repayment_rate,
    branch_approval_rate, branch_product_diversity,

    ever_npa, max_overdue_0_30, max_overdue_31_60, max_par30_amount, max_par90_amount,
    avg_installment_delay_days, pct_ontime_installments,
    coalesce(prior_npa_loan_count, 0) AS prior_npa_loan_count,
    coalesce(max_overdue_amount_ever, 0) AS max_overdue_amount_ever, days_since_last_loan_closed,
    avg_prior_loan_duration, coalesce(completed_loans_count, 0) AS completed_loans_count,

    fpd
FROM fpd_label
LEFT JOIN loan_accounts ON id = loan_id
LEFT JOIN loan_product_features USING (loan_id)
LEFT JOIN prior_loan_count USING (loan_id)
LEFT JOIN savings_to_loan_ratio USING (loan_id)
LEFT JOIN kyc_loan_timing USING (loan_id)
LEFT JOIN guarantor_features USING (loan_id)
LEFT JOIN prior_repayment_history USING (loan_id)
LEFT JOIN prior_delinquency_history USING (loan_id)
LEFT JOIN prior_closure_history USING (loan_id)
LEFT JOIN member_profile_features USING (member_id)
LEFT JOIN member_borrowing_features USING (member_id)
LEFT JOIN member_ageing_features USING (member_id)
LEFT JOIN savings_account_features USING (member_id)
LEFT JOIN penalty_features USING (member_id)
LEFT JOIN savings_flow_features USING (member_id)
LEFT JOIN savings_activity_features USING (member_id)
LEFT JOIN deposit_growth_trend USING (member_id)
LEFT JOIN last5_meetings_attendance USING (member_id)
LEFT JOIN max_consecutive_missed USING (member_id)
LEFT JOIN kyc_member_features USING (member_id)
LEFT JOIN (SELECT id AS member_id, group_id FROM members) USING (member_id)
LEFT JOIN group_default_rate USING (group_id)
LEFT JOIN group_repayment_rate USING (group_id)
LEFT JOIN group_stability_ratio USING (group_id)
LEFT JOIN branch_features USING (branch_id)
