-- The orders that each pair of sub-categories shares.
SELECT a.sub_category AS item_a, b.sub_category AS item_b, count(DISTINCT order_id) AS n_orders
FROM order_lines AS a JOIN order_lines AS b USING (order_id)
WHERE a.sub_category < b.sub_category
GROUP BY ALL
