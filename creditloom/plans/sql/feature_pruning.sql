-- What is done with each feature, and how many columns it yields.
-- uses: feature_std_report, _category_cells
SELECT
    feature,
    'numeric' AS kind,
    CASE
        WHEN std IS NULL THEN 'drop_no_std'
        WHEN std = 0 THEN 'drop_zero_std'
        WHEN std > 10000 THEN 'log'
        ELSE 'keep'
    END AS action,
    coalesce(std > 0, false)::BIGINT AS output_columns
FROM feature_std_report
UNION ALL
SELECT
    feature,
    'categorical',
    CASE WHEN count(level) = 0 THEN 'drop_all_null' ELSE 'encode' END,
    greatest(count(DISTINCT level) - 1, 0)
FROM _category_cells
GROUP BY feature
