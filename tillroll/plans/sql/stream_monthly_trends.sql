SELECT last_day(order_date) AS month_end, count(*) AS n_lines, sum(total_sales) AS total_sales,
       sum(total_profit) AS total_profit
FROM order_lines
GROUP BY month_end
