WITH years AS (SELECT order_year FROM {{active_years}} WHERE is_active), kept AS (
    SELECT *, (SELECT min(order_year) FROM years) AS first_year, (SELECT max(order_year) FROM years) AS last_year
    FROM order_lines
    WHERE year(order_date) BETWEEN first_year AND last_year
)
SELECT customer_id, ((SELECT max(order_date) FROM kept) + 1 - max(order_date))::INTEGER AS recency,
       count(DISTINCT order_id) AS frequency, sum(total_sales) AS monetary, first_year, last_year
FROM kept
WHERE customer_id IS NOT NULL
GROUP BY customer_id, first_year, last_year
