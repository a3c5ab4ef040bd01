-- The share of each group's members who are still active.
SELECT
    group_id,
    count(*) AS total_members_ever,
    count(*) FILTER (lower(status) = 'active') AS active_members_now,
    nullif(active_members_now, 0) / total_members_ever AS group_stability_ratio
FROM members
WHERE group_id IS NOT NULL
GROUP BY group_id
