-- The numeric features by standard deviation.
-- uses: _numeric_cells
WITH banded AS (
    SELECT
        feature,
        CASE
            WHEN count(value) < 2 THEN NULL
            WHEN count(DISTINCT value) = 1 THEN 0
            ELSE stddev_samp(value)
        END AS std,
        CASE
            WHEN std IS NULL THEN 'NaN Std (Drop)'
            WHEN std = 0 THEN 'Zero Std (Drop)'
            WHEN std < 0.01 THEN 'Near Zero Std'
            WHEN std < 1 THEN 'Low Std'
            WHEN std < 100 THEN 'Medium Std'
            WHEN std < 10000 THEN 'High Std'
            ELSE 'Very High Std'
        END AS category
    FROM _numeric_cells
    GROUP BY feature
)
SELECT
    *,
    count(*) OVER (PARTITION BY category) AS features_in_category,
    (row_number() OVER (ORDER BY std DESC NULLS LAST, feature))::INTEGER AS std_rank
FROM banded
