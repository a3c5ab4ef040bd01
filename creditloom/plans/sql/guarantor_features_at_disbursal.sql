-- The guarantors of each loan, with the figures last reported before its payout.
-- uses: _payouts
WITH reported AS (
    SELECT
        loan_id,
        first(active_guarantee_count ORDER BY snapshot_date DESC, active_guarantee_count DESC)
            FILTER (active_guarantee_count IS NOT NULL) AS active_guarantee_count,
        first(borrowers_overdue_count ORDER BY snapshot_date DESC, borrowers_overdue_count DESC)
            FILTER (borrowers_overdue_count IS NOT NULL) AS borrowers_overdue_count,
        first(circular_guarantee_flag ORDER BY snapshot_date DESC, circular_guarantee_flag DESC)
            FILTER (circular_guarantee_flag IS NOT NULL) AS circular_guarantee_flag,
        first(guarantor_burden_tier ORDER BY snapshot_date DESC, guarantor_burden_tier DESC)
            FILTER (guarantor_burden_tier IS NOT NULL) AS guarantor_burden_tier,
        first(contingent_principal ORDER BY snapshot_date DESC, contingent_principal DESC)
            FILTER (contingent_principal IS NOT NULL) AS contingent_principal
    FROM _payouts
    JOIN loan_guarantors g ON g.loan_account_id = loan_id
    LEFT JOIN guarantor_exposure_snapshots s
        ON s.guarantor_member_id = g.guarantor_member_id AND snapshot_date < cutoff
    GROUP BY loan_id, g.id
),
summaries AS (
    SELECT
        loan_id,
        count(*) AS guarantor_count,
        avg(list_position(['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH'], upper(guarantor_burden_tier)))
            AS avg_guarantor_burden_tier,
        coalesce(fsum(contingent_principal), 0) AS total_contingent_liability,
        count(*) FILTER (borrowers_overdue_count > 0) AS guarantors_with_overdue,
        bool_or(circular_guarantee_flag)::INTEGER AS has_circular_guarantee,
        avg(active_guarantee_count) AS avg_active_guarantees_per_guar
    FROM reported
    GROUP BY loan_id
)
SELECT * REPLACE (coalesce(guarantor_count, 0) AS guarantor_count)
FROM (SELECT loan_id FROM _payouts)
LEFT JOIN summaries USING (loan_id)
