-- The features that have missing values.
-- uses: _numeric_cells, _category_cells
SELECT feature, count(*) AS null_count FROM _numeric_cells WHERE value IS NULL GROUP BY feature
UNION ALL
SELECT feature, count(*) FROM _category_cells WHERE level IS NULL GROUP BY feature
