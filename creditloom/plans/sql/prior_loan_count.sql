-- The number of earlier loans of each loan's borrower.
-- uses: _prior_loans
SELECT loan_id, count(prior_id) AS prior_loan_count
FROM _prior_loans
GROUP BY loan_id
