-- The deposits of each month, and the exact number of members who made them.
-- uses: _member_transactions
SELECT
    date_trunc('month', fin_st_dt)::TIMESTAMP AS month_start,
    count(*) AS deposits,
    count(DISTINCT member_id) AS depositors
FROM _member_transactions
WHERE sav_cr > 0 AND fin_st_dt IS NOT NULL
GROUP BY month_start
