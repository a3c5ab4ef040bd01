-- Each member's mean deposit in the last 90 days and before.
-- uses: _extract, _member_transactions
WITH sums AS (
    SELECT
        member_id,
        sum(cents_in) FILTER (fin_st_dt >= as_of - INTERVAL 90 DAY) AS recent,
        count(*) FILTER (fin_st_dt >= as_of - INTERVAL 90 DAY) AS n_recent,
        sum(cents_in) FILTER (fin_st_dt < as_of - INTERVAL 90 DAY) AS older,
        count(*) - n_recent AS n_older
    FROM _member_transactions, _extract
    WHERE sav_cr > 0 AND fin_st_dt IS NOT NULL
    GROUP BY member_id
)
SELECT
    member_id,
    recent / (100 * n_recent) AS avg_recent_deposit,
    older / (100 * n_older) AS avg_older_deposit,
    round_even((recent * n_older - older * n_recent) / (n_recent * n_older), 0) / 100
        AS deposit_growth_trend
FROM sums
