SELECT row_id, reason_1, reason_2, reason_3, xai_summary FROM prospect_ranking
