SELECT product_name,
       first(category ORDER BY row_id, category) FILTER (category IS NOT NULL) AS category,
       first(sub_category ORDER BY row_id, sub_category) FILTER (sub_category IS NOT NULL) AS sub_category,
       avg(sales_price) AS avg_sales_price, count(*) AS n_lines
FROM order_lines
WHERE product_name IS NOT NULL
GROUP BY product_name
