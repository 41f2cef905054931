WITH totals AS (
    SELECT head.id AS order_id, total_amount, count(item.id) AS line_count,
           coalesce(sum(line_total), 0)::BIGINT AS lines_total,
           count(item.id) FILTER (coalesce(abs(quantity::HUGEINT * unit_price * (100 - coalesce(discount_pct, 0))
                                               - 100::HUGEINT * line_total) >= 100, true)) AS bad_line_count
    FROM crm_orders head LEFT JOIN (SELECT DISTINCT * FROM crm_order_items) item ON item.order_id = head.id
    GROUP BY ALL
)
SELECT *, total_amount - lines_total AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN total_amount IS NULL THEN 'no_total'
            WHEN difference != 0 THEN 'mismatch' WHEN bad_line_count > 0 THEN 'bad_lines' ELSE 'ok' END AS verdict
FROM totals
