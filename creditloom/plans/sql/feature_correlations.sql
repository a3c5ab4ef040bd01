-- Pearson's coefficient of every two numeric features, over the rows that have both.
-- uses: _numeric_cells
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS pair_rows,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM _numeric_cells a
JOIN _numeric_cells b ON a.installment_id = b.installment_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
