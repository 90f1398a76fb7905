SELECT segment,
       sum(total_sales) FILTER (category = 'Electronics') AS electronics,
       sum(total_sales) FILTER (category = 'Fittings') AS fittings,
       sum(total_sales) FILTER (category = 'Stationery') AS stationery,
       sum(total_sales) FILTER (category NOT IN ('Electronics', 'Fittings', 'Stationery')) AS other_categories,
       sum(total_sales) AS all_categories
FROM order_lines
WHERE segment IS NOT NULL AND category IS NOT NULL
GROUP BY segment
