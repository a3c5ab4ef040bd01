-- Each label with the details of its loan.
-- uses: fpd_label
SELECT
    f.installment_id, f.loan_id, f.fpd, l.member_id, l.branch_id, l.loan_product_id, l.loan_cycle,
    l.loan_number, l.sanctioned_amount, l.interest_rate, l.outstanding_principal, l.disbursed_at,
    l.status AS loan_status, l.purpose, l.num_installments, l.repayment_frequency,
    l.processing_fee, l.insurance_fee, l.created_at AS loan_created_at,
    l.updated_at AS loan_updated_at, l.emi_calculation_method, l.outstanding_interest,
    l.is_collateral_based, l.collateral_value, l.collateral_proof_urls, l.repayment_start_date,
    l.principal_per_installment, l.interest_per_installment, l.collection_frequency_cd
FROM fpd_label f
LEFT JOIN loan_accounts l ON l.id = f.loan_id
