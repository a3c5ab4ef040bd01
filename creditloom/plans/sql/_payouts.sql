-- The loans that were paid out, each with that instant as its cutoff.
SELECT l.id AS loan_id, l.member_id, l.branch_id, m.group_id, l.disbursed_at AS cutoff
FROM loan_accounts l
LEFT JOIN members m ON m.id = l.member_id
WHERE l.disbursed_at IS NOT NULL
