-- lead_list = upload_list
SELECT file_name, line_no, rank, lead_id, name, company, status, lead_source, lead_owner_id, owner_role, task_count,
       priority_score, priority_percentile, model_probability, priority_bucket, recommended_action,
       reason_1, reason_2, reason_3, xai_summary
FROM rule_ranking
JOIN (SELECT file_name, line_no, lead_id, name, company FROM upload_primary_rows)
    ON file_name = text_key AND line_no = number_key
