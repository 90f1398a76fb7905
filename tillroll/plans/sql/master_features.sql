WITH lines AS (
    SELECT *, if(total_sales > 0, total_profit / total_sales, 0) AS profit_margin
    FROM {{augmented_lines}}
    WHERE order_date IS NOT NULL
), featured AS (
    SELECT *,
           if(customer_id IS NULL, NULL, min(order_date) OVER customer) AS first_order_date,
           order_date - first_order_date AS days_since_first_order,
           if(postal_code IS NULL, NULL, avg(profit_margin) OVER (PARTITION BY postal_code)) AS postal_code_profitability,
           if(state IS NULL, NULL, coalesce(sum(total_sales) OVER (PARTITION BY state), 0)) AS state_sales_volume,
           if(sub_category IS NULL, NULL, avg(profit_margin) OVER (PARTITION BY sub_category)) AS subcategory_avg_margin,
           if(category IS NULL, NULL, avg(discount) OVER (PARTITION BY category)) AS category_avg_discount,
           if(customer_id IS NULL, NULL, avg(total_sales) OVER customer) AS customer_avg_order_size
    FROM lines
    WINDOW customer AS (PARTITION BY customer_id)
)
SELECT origin, source_id, customer_id, order_date, segment, region, state, category, sub_category,
       coalesce(quantity, median(quantity) OVER ()) AS quantity,
       coalesce(sales_price, median(sales_price) OVER ()) AS sales_price,
       coalesce(discount, median(discount) OVER ()) AS discount,
       coalesce(total_sales, median(total_sales) OVER ()) AS total_sales,
       coalesce(total_profit, median(total_profit) OVER ()) AS total_profit,
       coalesce(profit_margin, median(profit_margin) OVER ()) AS profit_margin,
       month(order_date)::INTEGER AS month_of_year,
       first_order_date,
       coalesce(days_since_first_order, median(days_since_first_order) OVER ()) AS days_since_first_order,
       coalesce(postal_code_profitability, median(postal_code_profitability) OVER ()) AS postal_code_profitability,
       coalesce(state_sales_volume, median(state_sales_volume) OVER ()) AS state_sales_volume,
       coalesce(subcategory_avg_margin, median(subcategory_avg_margin) OVER ()) AS subcategory_avg_margin,
       coalesce(category_avg_discount, median(category_avg_discount) OVER ()) AS category_avg_discount,
       coalesce(customer_avg_order_size, median(customer_avg_order_size) OVER ()) AS customer_avg_order_size
FROM featured
