-- Every data line of a usable file, with its values by canonical column name.
WITH fields AS (
    SELECT file_name, line_no, canonical, position,
           IF(fields[position] IN (FROM missing_markers), NULL, fields[position]) AS value
    FROM upload_records JOIN upload_header_mapping USING (file_name)
    WHERE NOT is_header
), leftmost AS (
    SELECT file_name, line_no, canonical, arg_min(value, position) AS value FROM fields GROUP BY ALL
)
SELECT file_name, line_no, role, map(array_agg(canonical), array_agg(value)) AS cell
FROM leftmost JOIN upload_intake_summary USING (file_name)
GROUP BY ALL
