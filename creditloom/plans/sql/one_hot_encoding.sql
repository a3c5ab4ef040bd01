-- A 0/1 cell for each row and each level but the first of each categorical feature.
-- uses: _category_cells
WITH levels AS (
    SELECT *
    FROM (SELECT DISTINCT feature, level FROM _category_cells WHERE level IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY level) > 1
)
SELECT
    installment_id,
    feature || '_' || l.level AS column_name,
    (c.level IS NOT DISTINCT FROM l.level)::INTEGER AS value
FROM _category_cells c
JOIN levels l USING (feature)
