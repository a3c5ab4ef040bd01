-- Labelled loans whose collateral is worth more than, as much as or less than was lent.
-- uses: fpd_label, loan_product_features
WITH sides AS (
    SELECT sign(coalesce(collateral_coverage_ratio, 0) - 1) AS side
    FROM fpd_label
    LEFT JOIN loan_product_features USING (loan_id)
)
SELECT
    b.bucket,
    count(s.side) AS row_count,
    100 * count(s.side) / nullif((SELECT count(*) FROM sides), 0) AS share_pct
FROM (VALUES ('above_1', 1), ('equal_1', 0), ('below_1', -1)) b(bucket, side)
LEFT JOIN sides s ON s.side = b.side
GROUP BY b.bucket
