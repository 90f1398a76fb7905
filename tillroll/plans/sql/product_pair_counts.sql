SELECT a.product_name AS product_a, b.product_name AS product_b, count(DISTINCT order_id) AS n_orders
FROM order_lines AS a JOIN order_lines AS b USING (order_id)
WHERE a.product_name < b.product_name
GROUP BY ALL
