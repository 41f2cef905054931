WITH charted AS (
    SELECT feature AS column_name, value
    FROM feature_values
    WHERE feature SIMILAR TO '.*_(ratio|velocity|score|day)'
    UNION ALL
    SELECT column_name, value
    FROM context_scorecard UNPIVOT (value FOR column_name IN (priority_score, priority_percentile))
), ranges AS (
    SELECT column_name, IF(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS range_start, (max(value) + margin - range_start) / 30 AS width
    FROM charted
    GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor((value - range_start) / width + 1e-9), 29)::INTEGER AS bin, value
    FROM charted JOIN ranges USING (column_name)
)
SELECT column_name, bin, range_start, width, count(value) AS lead_count
FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
