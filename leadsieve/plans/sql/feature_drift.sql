WITH sides AS (
    SELECT feature, is_number, coalesce(number, fill_number) AS number, coalesce(text, fill_category) AS text,
           false AS is_listed
    FROM model_values JOIN stratified_split USING (lead_id) JOIN preprocessing USING (feature)
    WHERE split = 'train'
    UNION ALL BY NAME
    SELECT feature, false AS is_number, text, true AS is_listed
    FROM prospect_features UNPIVOT (text FOR feature IN (status, lead_source, lead_owner_id, owner_role))
    UNION ALL BY NAME
    SELECT feature, true AS is_number, number, true AS is_listed
    FROM (SELECT * EXCLUDE (row_id, lead_id, status, lead_source, lead_owner_id, owner_role) FROM prospect_features)
    UNPIVOT (number FOR feature IN (COLUMNS(*)))
), counts AS (
    SELECT feature, is_number, number, count(*) FILTER (is_listed) AS listed, count(*) - listed AS trained
    FROM sides
    GROUP BY feature, is_number, number, text
), gaps AS (
    SELECT *, listed / sum(listed) OVER whole - trained / sum(trained) OVER whole AS gap,
           sum(listed) OVER rising / sum(listed) OVER whole
               - sum(trained) OVER rising / sum(trained) OVER whole AS lead,
           number NOT BETWEEN min(number) FILTER (trained > 0) OVER whole
                          AND max(number) FILTER (trained > 0) OVER whole AS is_beyond
    FROM counts
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, IF(is_number, 'number', 'category') AS kind,
       sum(listed)::BIGINT AS list_count, sum(trained)::BIGINT AS baseline_count,
       IF(is_number, max(abs(lead)), sum(abs(gap)) / 2) AS distance,
       sum(IF(coalesce(is_beyond, trained = 0), listed, 0))::BIGINT AS outside_count,
       (sum(listed * number) / list_count - center) / spread AS mean_shift
FROM gaps JOIN preprocessing USING (feature)
GROUP BY feature, is_number, center, spread
