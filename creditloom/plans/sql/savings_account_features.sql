-- Accounts, balance and months as a saver of each member.
-- uses: _extract
SELECT
    member_id,
    count(*) AS savings_account_count,
    coalesce(fsum(balance), 0) AS savings_balance,
    floor((epoch_us(as_of) - epoch_us(min(opening_date))) / 86400e6 / 30)::BIGINT
        AS savings_tenure_months
FROM savings_accounts, _extract
WHERE member_id IS NOT NULL
GROUP BY member_id, as_of
