-- Each member's worst ageing figures.
SELECT
    member_id,
    bool_or(npa_classification IS DISTINCT FROM 'standard')::INTEGER AS ever_npa,
    max(overdue_0_30) AS max_overdue_0_30,
    max(overdue_31_60) AS max_overdue_31_60,
    max(par_30_amount) AS max_par30_amount,
    max(par_90_amount) AS max_par90_amount
FROM loan_ageing_snapshot
WHERE member_id IS NOT NULL
GROUP BY member_id
