-- The borrower's identity review against each loan's payout.
-- uses: kyc_member_features
SELECT
    id AS loan_id,
    floor((epoch_us(disbursed_at) - epoch_us(kyc_approved_at)) / 86400e6)::BIGINT
        AS days_kyc_to_loan_sanction,
    coalesce(kyc_approved_at < disbursed_at, false)::INTEGER AS kyc_completed_before_loan
FROM loan_accounts
LEFT JOIN kyc_member_features USING (member_id)
