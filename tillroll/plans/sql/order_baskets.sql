SELECT order_id, count(*) AS n_lines, count(*) >= 2 AS multi_line,
       list_sort(list_distinct(list(sub_category))) AS sub_categories,
       list_sort(list_distinct(list(product_name))) AS product_names
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
