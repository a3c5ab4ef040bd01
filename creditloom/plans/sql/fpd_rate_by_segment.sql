-- The default rate at each level of six dimensions.
-- uses: fpd_label, prior_loan_count
WITH levels AS (
    SELECT
        f.fpd,
        unnest(
            ['gender', 'occupation', 'caste_category', 'marital_status', 'branch_type', 'borrower']
        ) AS dimension,
        unnest([
            m.gender, m.occupation, m.caste_category, m.marital_status, l.branch_type,
            CASE WHEN p.prior_loan_count > 0 THEN 'repeat' ELSE 'first_time' END
        ]) AS level
    FROM fpd_label f
    LEFT JOIN loan_accounts l ON l.id = f.loan_id
    LEFT JOIN members m ON m.id = l.member_id
    LEFT JOIN prior_loan_count p ON p.loan_id = f.loan_id
)
SELECT
    dimension, level, count(*) AS labelled, sum(fpd)::BIGINT AS defaults, avg(fpd) AS default_rate
FROM levels
GROUP BY dimension, level
