WITH figures AS (
    SELECT DISTINCT table_name, column_name, id, try_cast(value AS BIGINT) AS value
    FROM raw_cells
    WHERE column_name IN ('annual_revenue', 'employee_count', 'amount', 'total_amount',
                          'quantity', 'unit_price', 'line_total')
), quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM figures GROUP BY ALL
)
SELECT figures.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM figures JOIN quartiles USING (column_name)
WHERE value < lower_fence OR value > upper_fence
