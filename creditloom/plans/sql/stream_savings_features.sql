-- Each member's savings totals and regularity.
-- uses: _member_transactions
SELECT
    member_id,
    count(*) AS transaction_count,
    coalesce(fsum(sav_cr), 0) AS total_deposits,
    coalesce(fsum(sav_dr), 0) AS total_withdrawals,
    count(DISTINCT date_trunc('month', fin_st_dt)) FILTER (sav_cr > 0)
        AS deposit_consistency_months,
    max(fin_st_dt) AS last_savings_txn_date
FROM _member_transactions
GROUP BY member_id
