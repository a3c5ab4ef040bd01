-- The borrower's worst ageing figures before each payout.
-- uses: _payouts
SELECT
    loan_id,
    max((npa_classification IS DISTINCT FROM 'standard')::INTEGER) FILTER (a.member_id IS NOT NULL)
        AS ever_npa,
    max(overdue_0_30) AS max_overdue_0_30,
    max(overdue_31_60) AS max_overdue_31_60,
    max(par_30_amount) AS max_par30_amount,
    max(par_90_amount) AS max_par90_amount
FROM _payouts p
LEFT JOIN loan_ageing_snapshot a ON a.member_id = p.member_id AND snapshot_date < cutoff
GROUP BY loan_id
