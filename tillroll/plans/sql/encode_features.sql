WITH layout AS (
    SELECT part, level, (row_number() OVER (ORDER BY part, level) - 1)::INTEGER AS place
    FROM (SELECT DISTINCT unnest([1, 2, 3, 4]) AS part, unnest([segment, region, category, sub_category]) AS level
          FROM order_lines)
    WHERE level IS NOT NULL
)
SELECT request_id,
       (sales_price - (SELECT avg(sales_price) FROM order_lines))
           / (SELECT stddev_pop(sales_price) FROM order_lines) AS z_sales_price,
       (quantity - (SELECT avg(quantity) FROM order_lines)) / (SELECT stddev_pop(quantity) FROM order_lines) AS z_quantity,
       (discount - (SELECT avg(discount) FROM order_lines)) / (SELECT stddev_pop(discount) FROM order_lines) AS z_discount,
       (SELECT count(*) FROM layout)::INTEGER AS width,
       coalesce((SELECT list(place ORDER BY place) FROM layout
                 WHERE level = [r.segment, r.region, r.category, r.sub_category][part]), []) AS hot_positions
FROM (SELECT DISTINCT * FROM deal_requests) AS r
