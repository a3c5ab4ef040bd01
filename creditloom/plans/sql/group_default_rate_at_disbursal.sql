-- The share of the borrower's group who had defaulted before each payout.
-- uses: _payouts
SELECT
    loan_id,
    count(DISTINCT m.id) AS member_count,
    count(DISTINCT a.member_id) AS defaulted_members,
    defaulted_members / nullif(member_count, 0) AS group_default_rate
FROM _payouts p
LEFT JOIN members m ON m.group_id = p.group_id AND m.created_at < cutoff
LEFT JOIN loan_ageing_snapshot a
    ON a.member_id = m.id
    AND a.snapshot_date < cutoff
    AND a.npa_classification IS DISTINCT FROM 'standard'
GROUP BY loan_id
