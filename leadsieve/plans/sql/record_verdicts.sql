WITH counted AS (
    SELECT *, IF(well_quoted, len(fields), NULL)::INTEGER AS field_count,
           max(field_count) FILTER (is_header) OVER (PARTITION BY file_name) AS width
    FROM upload_records
)
SELECT file_name, line_no, role, line, field_count,
       CASE WHEN width IS NULL THEN 'bad_header' WHEN field_count IS NULL THEN 'open_quote'
            WHEN field_count > width THEN 'extra_fields' WHEN field_count < width THEN 'short' ELSE 'ok' END AS verdict
FROM counted JOIN upload_lines USING (file_name, line_no) JOIN upload_intake_summary USING (file_name)
WHERE NOT is_header
