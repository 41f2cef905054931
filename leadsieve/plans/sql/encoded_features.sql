SELECT lead_id,
       IF(is_number, 'num__' || feature, 'cat__' || feature || '_' || coalesce(text, fill_category)) AS term,
       IF(is_number, (coalesce(number, fill_number) - center) / spread, 1) AS value
FROM model_values JOIN preprocessing USING (feature) JOIN stratified_split USING (lead_id)
WHERE term IS NOT NULL
QUALIFY bool_or(split = 'train') OVER (PARTITION BY term)
