-- Every non-empty line of the upload, with its unquoted fields.
SELECT file_name, line_no,
       line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)*') AS well_quoted,
       list_transform(
           regexp_extract_all(line || ',', '(?:"((?:[^"]|"")*)")?([^",][^,]*)?,', ['quoted', 'plain']),
           lambda field: concat(replace(field.quoted, '""', '"'), field.plain)
       ) AS fields
FROM upload_lines
WHERE line != ''
