SELECT sub_category, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM order_lines) AS support
FROM order_lines
WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
GROUP BY sub_category
