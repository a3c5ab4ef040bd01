-- The numeric cells that remain after dropping and log-scaling.
-- uses: _numeric_cells, feature_std_report, log_transform_features
SELECT installment_id, feature, value
FROM _numeric_cells
JOIN feature_std_report USING (feature)
WHERE std > 0 AND std <= 10000
UNION ALL
SELECT installment_id, feature, value
FROM log_transform_features
