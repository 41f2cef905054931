SELECT DISTINCT priority_score AS threshold,
       count(*) OVER chosen AS selected,
       (sum(label) OVER chosen)::BIGINT AS true_positives,
       true_positives / selected AS precision,
       coalesce(true_positives / nullif(sum(label) OVER (), 0), 0) AS recall,
       coalesce((selected - true_positives) / nullif(sum(1 - label) OVER (), 0), 0) AS false_positive_rate
FROM holdout_predictions
WINDOW chosen AS (ORDER BY priority_score DESC)
