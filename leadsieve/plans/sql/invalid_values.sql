WITH checked AS (
    SELECT table_name, column_name, value, count(*) AS frequency,
           CASE WHEN column_name LIKE '%_date' THEN 'date' WHEN column_name LIKE '%_datetime' THEN 'clock'
                WHEN column_name LIKE 'is_%' THEN 'flag' END AS kind,
           value IS NOT NULL AND CASE kind
               WHEN 'date' THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
               WHEN 'clock' THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
                                          AS TIMESTAMP) IS NULL
               ELSE lower(value) NOT IN ('true', 'false', '1', '0', 'yes', 'no') END AS invalid
    FROM raw_cells
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, kind,
       coalesce(sum(frequency) FILTER (value IS NOT NULL), 0)::BIGINT AS filled_count,
       coalesce(sum(frequency) FILTER (invalid), 0)::BIGINT AS invalid_count,
       first(value ORDER BY frequency DESC, value) FILTER (invalid) AS commonest_invalid
FROM checked
WHERE kind IS NOT NULL
GROUP BY table_name, column_name, kind
