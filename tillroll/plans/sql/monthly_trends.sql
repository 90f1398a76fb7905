WITH calendar AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))) AS month_end
    FROM order_lines
)
SELECT month_end, coalesce(n_lines, 0) AS n_lines, coalesce(total_sales, 0) AS total_sales,
       coalesce(total_profit, 0) AS total_profit
FROM calendar LEFT JOIN {{stream_monthly_trends}} USING (month_end)
