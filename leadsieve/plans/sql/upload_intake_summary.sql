WITH files AS (
    SELECT file_name, count(line_no) AS lines, any_value(fields) FILTER (is_header) AS header,
           coalesce(bool_and(well_quoted) AND max(len(fields)) = len(header), false) AS readable
    FROM (SELECT DISTINCT file_name FROM upload_lines) LEFT JOIN upload_records USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN file_name ILIKE '%opp%' THEN 'opportunity'
            WHEN regexp_matches(lower(file_name), 'lead|prospect') THEN 'lead'
            WHEN file_name ILIKE '%task%' THEN 'task'
            WHEN file_name ILIKE '%account%' THEN 'account'
            WHEN regexp_matches(lower(file_name), 'user|owner|rep|salesperson') THEN 'user'
            WHEN file_name ILIKE '%contact%' THEN 'contact' ELSE 'unknown' END AS role,
       CASE WHEN NOT readable THEN 'unreadable' WHEN lines = 1 THEN 'empty' ELSE 'usable' END AS state,
       IF(readable, lines - 1, NULL) AS row_count,
       IF(readable, len(header), NULL)::INTEGER AS column_count,
       IF(readable, array_to_string(header[:6], ', '), NULL) AS sample_columns
FROM files
