-- The guarantors of each loan, with their last known figures.
-- uses: guarantor_latest_exposure
SELECT
    loan_account_id AS loan_id,
    count(*) AS guarantor_count,
    avg(list_position(['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH'], upper(guarantor_burden_tier)))
        AS avg_guarantor_burden_tier,
    coalesce(fsum(contingent_principal), 0) AS total_contingent_liability,
    count(*) FILTER (borrowers_overdue_count > 0) AS guarantors_with_overdue,
    bool_or(circular_guarantee_flag)::INTEGER AS has_circular_guarantee,
    avg(active_guarantee_count) AS avg_active_guarantees_per_guar
FROM loan_guarantors
LEFT JOIN guarantor_latest_exposure USING (guarantor_member_id)
WHERE loan_account_id IS NOT NULL
GROUP BY loan_account_id
