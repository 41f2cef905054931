WITH overall AS (
    SELECT count(*) AS n, max(threshold) AS threshold, avg((label = predicted)::INTEGER) AS accuracy
    FROM holdout_predictions
)
SELECT overall.*, precision, recall, f1, roc_auc, COLUMNS('^top_')
FROM overall
LEFT JOIN classification_report ON class_name = '1'
LEFT JOIN scorecard_comparison ON method = 'fitted'
