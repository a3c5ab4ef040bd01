-- The rows at each level of the categorical features that have a value.
-- uses: _category_cells
SELECT feature, level, count(*) AS row_count
FROM _category_cells
WHERE feature IN (SELECT feature FROM _category_cells WHERE level IS NOT NULL)
GROUP BY feature, level
