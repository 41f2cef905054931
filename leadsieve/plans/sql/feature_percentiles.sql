WITH inputs AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS filled
    FROM feature_values
    WHERE feature IN (SELECT feature FROM scorecard_weights WHERE context IS NOT NULL)
)
SELECT lead_id, feature, value,
       IF(value IS NULL, 0, (rank() OVER (PARTITION BY feature ORDER BY value)
           + count(*) OVER (PARTITION BY feature ORDER BY value))
           / 2 / count(value) OVER (PARTITION BY feature)) AS percentile,
       1 - percentile AS inverse_percentile,
       IF(filled IS NULL, 0, (rank() OVER (PARTITION BY feature ORDER BY filled)
           + count(*) OVER (PARTITION BY feature ORDER BY filled))
           / 2 / count(filled) OVER (PARTITION BY feature)) AS filled_percentile
FROM inputs
