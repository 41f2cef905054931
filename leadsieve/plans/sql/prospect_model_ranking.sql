WITH inputs AS (
    SELECT row_id, model_terms.*, to_json(prospect) -> feature AS value
    FROM (SELECT * REPLACE (greatest(owner_tenure_days, 0) AS owner_tenure_days) FROM prospect_features) prospect,
         model_terms
), logits AS (
    SELECT row_id,
           sum(coefficient * (CASE WHEN value IS NULL THEN fill_value
                                   WHEN json_type(value) = 'VARCHAR'
                                       THEN ((value ->> '$') IS NOT DISTINCT FROM category)::DOUBLE
                                   ELSE value::DOUBLE END - center) / IF(spread = 0, 1, spread)) AS logit
    FROM inputs
    GROUP BY row_id
)
SELECT row_id, rank, lead_id, priority_score, priority_bucket, 1 / (1 + exp(-logit)) AS model_probability
FROM prospect_ranking JOIN logits USING (row_id)
