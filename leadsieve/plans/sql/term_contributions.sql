SELECT lead_id, term, feature, category, is_number,
       coefficient * (CASE WHEN number IS NOT NULL THEN number
                           WHEN text IS NOT NULL THEN (text IS NOT DISTINCT FROM category)::DOUBLE
                           ELSE fill_value END - center) / IF(spread = 0, 1, spread) AS contribution
FROM (SELECT id AS lead_id, model_terms.* FROM crm_leads, model_terms)
LEFT JOIN model_values USING (lead_id, feature)
