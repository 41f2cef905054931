WITH spellings AS (
    SELECT table_name, column_name, value AS raw_value, count(*) AS row_count,
           regexp_replace(lower(value), '[^\pL\pN]', '', 'g') AS letters,
           regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed
    FROM raw_cells
    WHERE value IS NOT NULL AND (table_name || '.' || column_name) SIMILAR TO
          'crm_(leads.(status|lead_source)|tasks.(status|priority)|users.role|accounts.(industry|billing_.*))'
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, raw_value,
       IF(letters = '', NULL, first(trimmed) OVER variants) AS standard_value, row_count
FROM spellings
WINDOW variants AS (PARTITION BY table_name, column_name, letters ORDER BY row_count DESC, raw_value)
