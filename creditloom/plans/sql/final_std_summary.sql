-- The size and spread of the feature table after dropping and log-scaling.
-- uses: fpd_label, _pruned_cells
SELECT
    (SELECT count(*) FROM fpd_label) AS row_count,
    count(*) + 7 AS feature_count,
    min(std) AS min_std,
    max(std) AS max_std,
    avg(std) AS mean_std
FROM (SELECT stddev_samp(value) AS std FROM _pruned_cells GROUP BY feature)
