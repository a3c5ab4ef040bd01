-- The share of each group's members who were ever non-performing.
-- uses: member_ageing_features
SELECT
    group_id,
    count(*) AS member_count,
    count(*) FILTER (ever_npa = 1) AS defaulted_members,
    defaulted_members / member_count AS group_default_rate
FROM members
LEFT JOIN member_ageing_features ON member_id = id
WHERE group_id IS NOT NULL
GROUP BY group_id
