SELECT sub_category, count(*) AS n_lines, min(sales_price) AS min_price, max(sales_price) AS max_price,
       avg(sales_price) AS mean_price
FROM order_lines
WHERE sub_category IS NOT NULL
GROUP BY sub_category
