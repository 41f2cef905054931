WITH shown AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INTEGER AS row_no, line_no, fields
    FROM upload_records
    WHERE NOT is_header
    QUALIFY row_no <= 10
)
SELECT file_name, row_no, line_no, position, header,
       IF(fields[position] IN (FROM missing_markers), NULL, fields[position]) AS value
FROM shown JOIN upload_header_mapping USING (file_name)
