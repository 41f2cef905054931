SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS pair_count,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS correlation
FROM feature_values a JOIN feature_values b USING (lead_id)
GROUP BY a.feature, b.feature
