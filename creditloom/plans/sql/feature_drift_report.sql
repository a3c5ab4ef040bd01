-- The population stability index of each feature at payout, by quarter, against the older loans.
-- uses: underwriting_feature_table
WITH numbers AS (
    SELECT
        CASE WHEN disbursed_at >= TIMESTAMP '2024-07-01'
            THEN date_trunc('quarter', disbursed_at)::TIMESTAMP END AS quarter_start,
        round(COLUMNS(* EXCLUDE (installment_id, loan_id, disbursed_at, fpd))::DOUBLE, 6)
    FROM underwriting_feature_table
), cells AS MATERIALIZED (
    SELECT * FROM numbers
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (quarter_start))))
), ordered AS (
    SELECT feature, list(value ORDER BY value) AS sorted
    FROM cells
    WHERE quarter_start IS NULL AND value IS NOT NULL
    GROUP BY feature
), cuts AS (
    SELECT DISTINCT feature, sorted[(k * len(sorted) + 9) // 10] AS cut
    FROM ordered, range(1, 10) deciles(k)
), binned AS (
    SELECT feature, quarter_start, CASE WHEN value IS NULL THEN -1 ELSE (
        SELECT count(*) FROM cuts WHERE cuts.feature = cells.feature AND cut < value
    ) END AS bin
    FROM cells
), sides AS (
    SELECT
        feature, quarter, bin,
        count(*) FILTER (quarter_start IS NULL) AS before,
        count(*) FILTER (quarter_start = quarter) AS after
    FROM binned, (SELECT DISTINCT quarter_start AS quarter FROM cells WHERE quarter IS NOT NULL)
    GROUP BY feature, quarter, bin
), shares AS (
    SELECT
        *,
        greatest(before / nullif(sum(before) OVER line, 0), 0.0001) AS b,
        greatest(after / sum(after) OVER line, 0.0001) AS q
    FROM sides
    WINDOW line AS (PARTITION BY feature, quarter)
)
SELECT
    feature,
    quarter AS quarter_start,
    sum(before)::BIGINT AS baseline_rows,
    sum(after)::BIGINT AS quarter_rows,
    sum(if(bin = -1, before, 0))::BIGINT AS baseline_nulls,
    sum(if(bin = -1, after, 0))::BIGINT AS quarter_nulls,
    CASE WHEN sum(before) > 0 THEN sum((q - b) * ln(q / b)) END AS psi
FROM shares
GROUP BY feature, quarter
