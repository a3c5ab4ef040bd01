-- The last known figures of each guarantor, and the number of their snapshots.
-- uses: guarantor_latest_exposure
SELECT *
FROM (
    SELECT guarantor_member_id, count(*) AS snapshots_seen
    FROM guarantor_exposure_snapshots
    GROUP BY guarantor_member_id
)
JOIN guarantor_latest_exposure USING (guarantor_member_id)
