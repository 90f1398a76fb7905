WITH fences AS {{outlier_fences}}, copies AS (
    SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM {{raw_lines_with_dates}} AS line
), judged AS (
    SELECT CASE WHEN copy_no > 1 THEN 'duplicate'
                WHEN order_date IS NULL THEN 'missing_order_date'
                WHEN ordered IS NULL THEN 'invalid_order_date'
                WHEN sales_price IS NULL THEN 'missing_price'
                WHEN abs(sales_price) NOT BETWEEN (SELECT lower_fence FROM fences WHERE step_no = 1)
                                              AND (SELECT upper_fence FROM fences WHERE step_no = 1) THEN 'price_outlier'
                WHEN profit IS NULL THEN 'missing_profit'
                WHEN profit NOT BETWEEN (SELECT lower_fence FROM fences WHERE step_no = 2)
                                    AND (SELECT upper_fence FROM fences WHERE step_no = 2) THEN 'profit_outlier'
           END AS reason,
           * EXCLUDE (customer_name, ordered, shipped, copy_no)
    FROM copies
)
SELECT * FROM judged WHERE reason IS NOT NULL
