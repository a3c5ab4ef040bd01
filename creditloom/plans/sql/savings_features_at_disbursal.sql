-- The borrower's savings behaviour before each payout.
-- uses: _payouts, _member_transactions
WITH earlier AS (
    SELECT
        *,
        CASE WHEN sav_cr > 0 AND fin_st_dt >= cutoff - INTERVAL 90 DAY THEN cents_in END AS recent,
        CASE WHEN sav_cr > 0 AND fin_st_dt < cutoff - INTERVAL 90 DAY THEN cents_in END AS older
    FROM _payouts p
    LEFT JOIN _member_transactions t ON t.member_id = p.member_id AND fin_st_dt < cutoff
)
SELECT
    loan_id,
    count(DISTINCT date_trunc('month', fin_st_dt)) FILTER (sav_cr > 0)
        AS deposit_consistency_months,
    floor((epoch_us(cutoff) - epoch_us(max(fin_st_dt))) / 86400e6)::BIGINT
        AS days_since_last_savings_txn,
    favg(sav_cr) FILTER (fin_st_dt >= cutoff - INTERVAL 180 DAY) AS avg_monthly_deposit,
    round_even(
        (sum(recent) * count(older) - sum(older) * count(recent)) / (count(recent) * count(older)),
        0
    ) / 100 AS deposit_growth_trend,
    round_even(1e4 * coalesce(sum(cents_in), 0) / nullif(sum(cents_out), 0), 0) / 1e4
        AS deposit_to_withdrawal_ratio
FROM earlier
GROUP BY loan_id, cutoff
