WITH customers AS (
    SELECT customer_id, ((SELECT max(order_date) FROM order_lines) + 1 - max(order_date))::INTEGER AS recency,
           count(DISTINCT order_id) AS frequency, sum(total_sales) AS monetary
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0) AS z_recency,
       coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0) AS z_frequency,
       coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0) AS z_monetary
FROM customers
