WITH deals AS (
    SELECT *, lower(regexp_replace(stage_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) = 'closed won' AS won
    FROM crm_opportunities
), standing AS (
    SELECT opportunity_id, count(*) AS orders, sum(total_amount) AS ordered
    FROM crm_orders
    WHERE lower(regexp_replace(status, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
)
SELECT lead_source_id AS lead_id,
       count(*) AS opportunity_count,
       coalesce(sum(amount), 0)::BIGINT AS opportunity_amount,
       count(*) FILTER (won) AS won_count,
       coalesce(sum(amount) FILTER (won), 0)::BIGINT AS won_amount,
       coalesce(sum(orders), 0)::BIGINT AS order_count,
       coalesce(sum(ordered), 0)::BIGINT AS order_amount
FROM deals LEFT JOIN standing ON id = opportunity_id
WHERE lead_source_id IS NOT NULL
GROUP BY lead_source_id
