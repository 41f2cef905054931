SELECT feature, avg(abs(shapley_value)) AS mean_abs_shapley_value,
       min(shapley_value) AS min_shapley_value, max(shapley_value) AS max_shapley_value,
       row_number() OVER (ORDER BY round(mean_abs_shapley_value, 9) DESC, feature)::INTEGER AS place
FROM linear_shapley_values
GROUP BY feature
