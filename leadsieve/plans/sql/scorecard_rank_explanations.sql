WITH points AS (
    SELECT lead_id, feature,
           context * CASE block WHEN 'context' THEN 40 * p WHEN 'urgency' THEN 30 * (1 - p)
                                WHEN 'engagement' THEN 20 * p ELSE 10 * p END AS earned
    FROM context_percentiles JOIN scorecard_weights USING (feature)
    WHERE context IS NOT NULL
), edges AS (
    SELECT lead_id, list({feature: feature, edge: edge} ORDER BY round(edge, 9) DESC, feature) AS inputs
    FROM (SELECT *, earned - avg(earned) OVER (PARTITION BY feature) AS edge FROM points)
    GROUP BY lead_id
)
SELECT lead_id, row_number() OVER (ORDER BY priority_score DESC, lead_id) AS rank, priority_score, priority_bucket,
       inputs[1].feature AS input_1, inputs[1].edge AS edge_1, inputs[2].feature AS input_2, inputs[2].edge AS edge_2,
       inputs[3].feature AS input_3, inputs[3].edge AS edge_3,
       inputs[16].feature AS weakest_input, inputs[16].edge AS weakest_edge
FROM edges JOIN context_scorecard USING (lead_id)
