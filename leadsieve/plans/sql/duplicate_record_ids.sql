SELECT table_name, id, count(*) AS row_count,
       count(DISTINCT json_merge_patch(record, '{"exported_at": null}')) AS version_count
FROM raw_records
GROUP BY table_name, id
HAVING count(*) > 1
