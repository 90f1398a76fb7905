SELECT customer_id, order_date, row_id, segment, region, category, sub_category, sales_price, quantity, discount, profit,
       sum(total_profit) OVER (PARTITION BY customer_id) AS lifetime_profit, segment_label
FROM order_lines LEFT JOIN segment_labels USING (customer_id)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, row_id, segment, region, category, sub_category,
                                                             sales_price, quantity, discount, profit) = 1
