SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, country, city, state, postal_code,
       region, product_id, category, sub_category, product_name, sales_price, quantity, discount, profit, days_to_ship,
       sales_price / nullif(1 - discount, 0) AS original_price,
       quantity * sales_price AS total_sales,
       quantity * profit AS total_profit,
       quantity * (original_price - sales_price) AS total_discount
FROM (SELECT * REPLACE (trunc(coalesce(quantity, median_quantity))::INTEGER AS quantity) FROM {{fenced_lines}})
WHERE kept
