-- The savings transactions that belong to a member. Sums of cents are exact, which keeps a half
-- from tipping the wrong way when it is rounded.
SELECT
    a.member_id,
    t.fin_st_dt,
    t.sav_cr,
    t.sav_dr,
    round(t.sav_cr * 100, 6) AS cents_in,
    round(t.sav_dr * 100, 6) AS cents_out
FROM savings_transactions t
JOIN savings_accounts a ON a.id = t.savings_account_id
WHERE a.member_id IS NOT NULL
