SELECT * FROM order_lines WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) >= 2
