SELECT coalesce(sum(total_sales), 0) AS total_sales, coalesce(sum(total_profit), 0) AS total_profit,
       count(DISTINCT customer_id) AS n_customers
FROM order_lines
