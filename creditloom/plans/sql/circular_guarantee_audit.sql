-- Members who reach each other along guarantees.
-- uses: guarantor_latest_exposure
WITH RECURSIVE backs AS (
    SELECT DISTINCT g.guarantor_member_id AS giver, l.member_id AS taker
    FROM loan_guarantors g
    JOIN loan_accounts l ON l.id = g.loan_account_id
    WHERE giver <> taker
),
reaches AS (
    SELECT giver, taker FROM backs
    UNION
    SELECT r.giver, b.taker FROM reaches r JOIN backs b ON b.giver = r.taker
)
SELECT
    there.giver AS member_id,
    min(there.taker) AS circle_id,
    count(*) AS circle_size,
    circular_guarantee_flag AS reported_flag
FROM reaches there
JOIN reaches back ON back.giver = there.taker AND back.taker = there.giver
LEFT JOIN guarantor_latest_exposure ON guarantor_member_id = there.giver
GROUP BY there.giver, circular_guarantee_flag
