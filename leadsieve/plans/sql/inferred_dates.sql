WITH fits AS (
    SELECT table_name, column_name, raw_value, row_count, place, name,
           strftime(moment, '%Y-%m-%dT%H:%M:%S')[:IF(for_clocks, 19, 10)] AS reading,
           count(*) OVER (PARTITION BY table_name, column_name, raw_value) AS formats
    FROM date_readings, LATERAL (VALUES
        (false, 1, 'iso', '.*', IF(format_name = 'iso', try_cast(standard_value AS TIMESTAMP), NULL)),
        (false, 2, 'month_first', '\d\d?/\d\d?/\d{4}', try_strptime(raw_value, '%m/%d/%Y')),
        (false, 3, 'day_first', '\d\d?/\d\d?/\d{4}', try_strptime(raw_value, '%d/%m/%Y')),
        (false, 4, 'dotted', '\d\d?\.\d\d?\.\d{4}', try_strptime(raw_value, '%d.%m.%Y')),
        (false, 5, 'year_first', '\d{4}/\d\d?/\d\d?', try_strptime(raw_value, '%Y/%m/%d')),
        (false, 6, 'month_worded', '[A-Z][a-z]{2} \d\d?, \d{4}', try_strptime(raw_value, '%b %d, %Y')),
        (false, 7, 'day_worded', '\d\d? [A-Z][a-z]{2} \d{4}', try_strptime(raw_value, '%d %b %Y')),
        (true, 1, 'iso', '.*', IF(format_name = 'iso', try_cast(standard_value AS TIMESTAMP), NULL)),
        (true, 2, 'zoned', '.*', IF(format_name = 'zoned', try_cast(standard_value AS TIMESTAMP), NULL)),
        (true, 3, 'spaced', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d', try_strptime(raw_value, '%Y-%m-%d %H:%M:%S')),
        (true, 4, 'month_first', '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d', try_strptime(raw_value, '%m/%d/%Y %H:%M:%S')),
        (true, 5, 'day_first', '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d', try_strptime(raw_value, '%d/%m/%Y %H:%M:%S')),
        (true, 6, 'dotted', '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d:\d\d', try_strptime(raw_value, '%d.%m.%Y %H:%M:%S')),
        (true, 7, 'month_first_minutes', '\d\d?/\d\d?/\d{4} \d\d?:\d\d', try_strptime(raw_value, '%m/%d/%Y %H:%M')),
        (true, 8, 'day_first_minutes', '\d\d?/\d\d?/\d{4} \d\d?:\d\d', try_strptime(raw_value, '%d/%m/%Y %H:%M')),
        (true, 9, 'dotted_minutes', '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d', try_strptime(raw_value, '%d.%m.%Y %H:%M'))
    ) candidates(for_clocks, place, name, shape, moment)
    WHERE for_clocks = (column_name LIKE '%_datetime') AND raw_value SIMILAR TO shape AND year(moment) >= 1
), weighed AS (
    SELECT *, sum(IF(formats = 1, row_count, 0)) OVER (PARTITION BY table_name, column_name, name) AS evidence FROM fits
), strongest AS (
    FROM weighed
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name, raw_value ORDER BY evidence DESC, place) = 1
), contested AS (
    SELECT strongest.*, max(other.evidence) FILTER (other.reading != strongest.reading) AS rival
    FROM strongest JOIN weighed other USING (table_name, column_name, raw_value)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN name IS NULL THEN 'unreadable' WHEN rival IS NULL THEN 'certain'
                   WHEN evidence > 0 AND evidence >= 20 * rival THEN 'inferred' ELSE 'ambiguous' END AS verdict
    FROM date_readings LEFT JOIN contested USING (table_name, column_name, raw_value, row_count)
)
SELECT table_name, column_name, raw_value, IF(verdict = 'ambiguous', NULL, name) AS format_name,
       IF(verdict = 'ambiguous', NULL, reading) AS standard_value, verdict, row_count
FROM judged
