-- One row per lead and input of the context scorecard.
WITH inputs AS (
    SELECT lead_id, feature,
           CASE WHEN category IS NULL OR count(lead_is_converted) OVER own = 0 THEN prior
                ELSE (sum(lead_is_converted) OVER own + 50 * prior) / (count(lead_is_converted) OVER own + 50)
           END AS value
    FROM context_values
    JOIN (SELECT lead_id, lead_is_converted, avg(lead_is_converted) OVER () AS prior FROM feature_table) USING (lead_id)
    WINDOW own AS (PARTITION BY feature, category)
    UNION ALL
    FROM feature_values
)
SELECT lead_id, feature,
       IF(value IS NULL, 0, (rank() OVER (PARTITION BY feature ORDER BY value)
           + count(*) OVER (PARTITION BY feature ORDER BY value))
           / 2 / count(value) OVER (PARTITION BY feature)) AS p
FROM inputs
