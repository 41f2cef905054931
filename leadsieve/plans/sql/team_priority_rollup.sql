WITH RECURSIVE members(user_id, member) AS (
    SELECT id, id FROM crm_users
    UNION
    SELECT user_id, id FROM members JOIN crm_users ON manager_id = member
)
SELECT user_id, count(DISTINCT member) AS team_size, count(lead_id) AS lead_count,
       count(*) FILTER (priority_bucket = 'Hot') AS hot_count,
       count(*) FILTER (lead_is_converted = 1) AS converted_count,
       avg(priority_score) AS mean_priority_score
FROM members
LEFT JOIN crm_leads ON owner_id = member
LEFT JOIN context_scorecard ON lead_id = id
GROUP BY user_id
