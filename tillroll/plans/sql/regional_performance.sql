SELECT *,
       (row_number() OVER (ORDER BY total_sales, region))::INTEGER AS sales_rank,
       (row_number() OVER (ORDER BY total_profit, region))::INTEGER AS profit_rank
FROM (SELECT region, sum(total_sales) AS total_sales, sum(total_profit) AS total_profit FROM order_lines GROUP BY region)
WHERE region IS NOT NULL
