-- Every categorical cell of the feature table, null or not.
-- uses: loan_feature_table
SELECT
    installment_id,
    unnest([
        'gender', 'occupation', 'caste_category', 'marital_status', 'kyc_status', 'branch_type',
        'is_collateral_based'
    ]) AS feature,
    unnest([
        gender, occupation, caste_category, marital_status, kyc_status, branch_type,
        CASE is_collateral_based WHEN true THEN 'True' WHEN false THEN 'False' END
    ]) AS level
FROM loan_feature_table
