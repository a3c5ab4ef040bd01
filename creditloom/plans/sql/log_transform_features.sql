-- Each value of the very widely spread features, and its logarithm.
-- uses: _numeric_cells, feature_std_report
SELECT
    installment_id,
    feature || '_log' AS feature,
    value AS raw_value,
    CASE WHEN value < 0 THEN 0 ELSE ln(1 + value) END AS value
FROM _numeric_cells
JOIN feature_std_report USING (feature)
WHERE std > 10000
