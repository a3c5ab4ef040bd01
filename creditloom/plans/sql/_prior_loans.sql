-- Each loan paired with every earlier loan of its borrower, or with nulls if there is none.
SELECT
    l.id AS loan_id,
    l.member_id,
    l.disbursed_at,
    p.id AS prior_id,
    p.status AS prior_status,
    p.disbursed_at AS prior_disbursed_at,
    p.updated_at AS prior_updated_at
FROM loan_accounts l
LEFT JOIN loan_accounts p ON p.member_id = l.member_id AND p.disbursed_at < l.disbursed_at
