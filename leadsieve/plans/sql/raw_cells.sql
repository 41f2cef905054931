-- Every cell of the nine raw tables, as text.
SELECT table_name, id, unnest(map_keys(cells)) AS column_name,
       generate_subscripts(map_keys(cells), 1)::INTEGER AS position, unnest(map_values(cells)) AS value
FROM (SELECT table_name, id, record::MAP(VARCHAR, VARCHAR) AS cells FROM raw_records)
