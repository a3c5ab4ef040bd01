-- Each member's deposits, withdrawals and recent mean credit.
-- uses: _extract, _member_transactions
SELECT
    member_id,
    coalesce(fsum(sav_cr), 0) AS total_deposits,
    coalesce(fsum(sav_dr), 0) AS total_withdrawals,
    round_even(1e4 * coalesce(sum(cents_in), 0) / nullif(sum(cents_out), 0), 0) / 1e4
        AS deposit_to_withdrawal_ratio,
    favg(sav_cr) FILTER (fin_st_dt >= as_of - INTERVAL 180 DAY) AS avg_monthly_deposit
FROM _member_transactions, _extract
GROUP BY member_id
