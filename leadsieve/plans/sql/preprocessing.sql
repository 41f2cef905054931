WITH train AS (
    SELECT *, coalesce(median(number) OVER (PARTITION BY feature), 0) AS fill,
           count(text) OVER (PARTITION BY feature, text) AS frequency
    FROM model_values JOIN stratified_split USING (lead_id)
    WHERE split = 'train'
)
SELECT feature, fill AS fill_number, avg(coalesce(number, fill)) AS center,
       IF(count(DISTINCT number) > 1, stddev_pop(coalesce(number, fill)), 1) AS spread
FROM train
WHERE is_number
GROUP BY feature, fill
UNION ALL BY NAME
SELECT feature, first(text ORDER BY frequency DESC, text) AS fill_category, count(DISTINCT text) AS category_count
FROM train
WHERE NOT is_number
GROUP BY feature
