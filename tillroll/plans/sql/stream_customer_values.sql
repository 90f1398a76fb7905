SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(*) AS n_lines,
       count(DISTINCT order_id) AS frequency, sum(total_sales) AS monetary, sum(total_profit) AS lifetime_profit,
       avg(total_sales) AS customer_avg_order_size
FROM order_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
