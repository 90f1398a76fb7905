SELECT year(order_date)::INTEGER AS order_year, count(*) AS n_lines, count(*) >= 10 AS is_active
FROM order_lines
GROUP BY order_year
