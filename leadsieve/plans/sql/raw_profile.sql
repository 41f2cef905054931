SELECT table_name, column_name, position, count(*) AS row_count, count(*) - count(value) AS missing_count,
       100 * missing_count / row_count AS missing_pct
FROM raw_cells
GROUP BY table_name, column_name, position
