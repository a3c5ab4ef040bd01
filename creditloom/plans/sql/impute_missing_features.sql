-- The fill value of each feature, the cells that take it, and the mean afterwards.
-- uses: _numeric_cells, _category_cells
WITH medians AS (
    SELECT feature, median(value) AS fill_number FROM _numeric_cells GROUP BY feature
)
SELECT
    feature,
    fill_number,
    NULL::VARCHAR AS fill_text,
    count(fill_number) FILTER (value IS NULL) AS filled_cells,
    favg(coalesce(value, fill_number)) AS mean_after
FROM _numeric_cells
JOIN medians USING (feature)
GROUP BY feature, fill_number
UNION ALL
SELECT feature, NULL, 'Unknown', count(*) FILTER (level IS NULL), NULL
FROM _category_cells
GROUP BY feature
