-- On-time repayment averaged from loans to members to the group.
-- uses: _payments
WITH loan_rates AS (
    SELECT loan_id, avg(on_time) AS rate FROM _payments GROUP BY loan_id
),
member_rates AS (
    SELECT member_id, favg(rate) AS rate
    FROM loan_rates
    JOIN loan_accounts ON id = loan_id
    GROUP BY member_id
)
SELECT group_id, count(*) AS rated_members, favg(rate) AS group_avg_repayment_rate
FROM member_rates
JOIN members ON id = member_id
WHERE group_id IS NOT NULL
GROUP BY group_id
