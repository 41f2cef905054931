SELECT lead_id, label,
       row_number() OVER (PARTITION BY label ORDER BY md5('42:' || lead_id), lead_id) AS position,
       IF(position <= floor(0.2 * count(*) OVER (PARTITION BY label) + 0.5), 'test', 'train') AS split
FROM (SELECT lead_id, (lead_is_converted IS TRUE)::INTEGER AS label FROM clean_leads)
