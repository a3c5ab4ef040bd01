-- Every numeric cell of the feature table, null or not.
-- uses: loan_feature_table
WITH numbers AS (
    SELECT
        installment_id,
        fpd,
        COLUMNS(* EXCLUDE (
            installment_id, loan_id, fpd, is_collateral_based, gender, occupation, caste_category,
            marital_status, kyc_status, branch_type
        ))::DOUBLE
    FROM loan_feature_table
)
SELECT installment_id, fpd, feature, value
FROM numbers
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (installment_id, fpd))))
