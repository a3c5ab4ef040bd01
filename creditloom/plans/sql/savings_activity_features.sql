-- How regularly and how recently each member saves.
-- uses: _extract, _member_transactions, savings_account_features
SELECT
    member_id,
    count(DISTINCT date_trunc('month', fin_st_dt)) AS active_months,
    max(fin_st_dt) AS last_savings_txn_date,
    count(DISTINCT date_trunc('month', fin_st_dt)) FILTER (sav_cr > 0)
        AS deposit_consistency_months,
    floor((epoch_us(as_of) - epoch_us(max(fin_st_dt))) / 86400e6)::BIGINT
        AS days_since_last_savings_txn,
    CASE
        WHEN savings_tenure_months < active_months THEN 0
        ELSE savings_tenure_months - active_months
    END AS inactive_savings_months
FROM _extract, _member_transactions
JOIN savings_account_features USING (member_id)
WHERE fin_st_dt IS NOT NULL
GROUP BY member_id, savings_tenure_months, as_of
