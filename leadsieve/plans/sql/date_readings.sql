WITH shaped AS (
    SELECT table_name, column_name, value AS raw_value, count(*) AS row_count,
           column_name LIKE '%_datetime' AS is_clock, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS time_of_day,
           CASE WHEN raw_value SIMILAR TO ('\d{4}-\d\d-\d\d' || IF(is_clock, 'T' || time_of_day, '')) THEN 'iso'
                WHEN raw_value SIMILAR TO ('\d\d/\d\d/\d{4}' || IF(is_clock, ' ' || time_of_day, '')) THEN 'us'
                WHEN is_clock AND raw_value SIMILAR TO ('\d{4}-\d\d-\d\dT' || time_of_day || '(Z|[+-]\d\d:[0-5]\d)')
                     AND raw_value[21:] <= '18:00' THEN 'zoned' END AS shape
    FROM raw_cells
    WHERE column_name SIMILAR TO '.*_date(time)?' AND value IS NOT NULL
    GROUP BY table_name, column_name, value
), parsed AS (
    SELECT *, IF(shape = 'us', concat(raw_value[7:10], '-', raw_value[1:2], '-', raw_value[4:5], raw_value[11:]),
                 raw_value[:19]) AS local_text,
           IF(shape = 'zoned', coalesce(try_cast(raw_value[20:22] AS INTEGER) * 60
                                        + try_cast(raw_value[20] || raw_value[24:] AS INTEGER), 0), 0) AS minutes_east,
           IF(shape IS NULL OR local_text LIKE '0000%', NULL, try_cast(local_text AS TIMESTAMP))
               - to_minutes(minutes_east) AS moment
    FROM shaped
)
SELECT table_name, column_name, raw_value, IF(year(moment) BETWEEN 1 AND 9999, shape, NULL) AS format_name,
       IF(format_name IS NULL, NULL, strftime(moment, '%Y-%m-%dT%H:%M:%S')[:IF(is_clock, 19, 10)]) AS standard_value,
       row_count
FROM parsed
