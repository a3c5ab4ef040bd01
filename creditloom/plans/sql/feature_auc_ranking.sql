-- The ROC-AUC of each numeric feature alone, from the defaults' mid-ranks (Mann-Whitney).
-- uses: _numeric_cells
WITH ranked AS (
    SELECT
        feature,
        CASE WHEN value IS NOT NULL THEN fpd END AS fpd,
        rank() OVER (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, round(value, 6)) - 1) / 2 AS mid_rank
    FROM _numeric_cells
)
SELECT
    feature,
    count(*) FILTER (fpd = 1) AS defaults,
    count(*) FILTER (fpd = 0) AS non_defaults,
    (sum(mid_rank) FILTER (fpd = 1) - defaults * (defaults + 1) / 2)
        / nullif(defaults * non_defaults, 0) AS roc_auc
FROM ranked
GROUP BY feature
