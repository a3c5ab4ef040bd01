-- The branch's track record before each payout.
-- uses: _payouts
WITH arrears AS (
    SELECT
        loan_id,
        avg((npa_classification IS DISTINCT FROM 'standard')::INTEGER) AS branch_npa_rate
    FROM _payouts p
    JOIN loan_ageing_snapshot a ON a.branch_id = p.branch_id AND snapshot_date < cutoff
    GROUP BY loan_id
)
SELECT
    loan_id,
    branch_npa_rate,
    favg(l.sanctioned_amount) AS branch_avg_sanctioned_amount,
    count(*) FILTER (l.disbursed_at < cutoff) / nullif(count(l.id), 0) AS branch_approval_rate,
    count(DISTINCT l.loan_product_id) AS branch_product_diversity
FROM _payouts p
LEFT JOIN arrears USING (loan_id)
LEFT JOIN loan_accounts l ON l.branch_id = p.branch_id AND l.created_at < cutoff
GROUP BY loan_id, branch_npa_rate
