-- Each branch's track record.
-- uses: _payments, stream_branch_npa_rate
WITH loan_rates AS (
    SELECT loan_id, avg(on_time) AS rate FROM _payments GROUP BY loan_id
),
lending AS (
    SELECT
        branch_id,
        favg(sanctioned_amount) AS branch_avg_sanctioned_amount,
        favg(rate) AS branch_avg_repayment_rate,
        count(disbursed_at) / count(*) AS branch_approval_rate,
        count(DISTINCT loan_product_id) AS branch_product_diversity
    FROM loan_accounts
    LEFT JOIN loan_rates ON loan_id = id
    WHERE branch_id IS NOT NULL
    GROUP BY branch_id
)
SELECT *
FROM (SELECT branch_id, branch_npa_rate FROM stream_branch_npa_rate)
FULL JOIN lending USING (branch_id)
