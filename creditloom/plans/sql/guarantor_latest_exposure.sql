-- The last known value of each of a guarantor's figures.
SELECT
    guarantor_member_id,
    first(
        active_guarantee_count
        ORDER BY snapshot_date DESC NULLS FIRST, active_guarantee_count DESC
    ) FILTER (active_guarantee_count IS NOT NULL) AS active_guarantee_count,
    first(
        borrowers_overdue_count
        ORDER BY snapshot_date DESC NULLS FIRST, borrowers_overdue_count DESC
    ) FILTER (borrowers_overdue_count IS NOT NULL) AS borrowers_overdue_count,
    first(
        circular_guarantee_flag
        ORDER BY snapshot_date DESC NULLS FIRST, circular_guarantee_flag DESC
    ) FILTER (circular_guarantee_flag IS NOT NULL) AS circular_guarantee_flag,
    first(
        guarantor_burden_tier
        ORDER BY snapshot_date DESC NULLS FIRST, guarantor_burden_tier DESC
    ) FILTER (guarantor_burden_tier IS NOT NULL) AS guarantor_burden_tier,
    first(
        contingent_principal
        ORDER BY snapshot_date DESC NULLS FIRST, contingent_principal DESC
    ) FILTER (contingent_principal IS NOT NULL) AS contingent_principal
FROM guarantor_exposure_snapshots
WHERE guarantor_member_id IS NOT NULL
GROUP BY guarantor_member_id
