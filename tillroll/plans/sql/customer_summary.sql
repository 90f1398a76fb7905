SELECT customer_id, sum(total_sales) AS total_sales, sum(total_profit) AS total_profit,
       count(DISTINCT order_id) AS order_count
FROM order_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
