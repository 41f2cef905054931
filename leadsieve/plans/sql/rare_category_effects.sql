WITH categories AS (
    SELECT feature, count(*) AS leads, sum(label) AS converted,
           leads * sum(converted) OVER whole / sum(leads) OVER whole AS expected
    FROM model_values JOIN stratified_split USING (lead_id) JOIN preprocessing USING (feature)
    WHERE split = 'train' AND fill_category IS NOT NULL
    GROUP BY feature, coalesce(text, fill_category)
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, count(*) AS category_count, count(*) FILTER (leads < 100) AS rare_count,
       coalesce(sum(leads) FILTER (leads < 100), 0)::BIGINT AS rare_leads,
       coalesce(sum((converted - expected) ** 2 * (1 / expected + 1 / (leads - expected))) FILTER (leads < 100), 0)
           AS chi_squared,
       chi_squared / nullif(rare_count, 0) AS spread_ratio,
       rare_leads >= 200 AND chi_squared > rare_count + 4 * sqrt(2 * rare_count) AS is_telling
FROM categories
GROUP BY feature
