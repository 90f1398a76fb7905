-- One row per dated real or synthetic line and group feature, with the line's key and the value it contributes.
SELECT origin,
       unnest(['postal_code_profitability', 'state_sales_volume', 'subcategory_avg_margin', 'category_avg_discount',
               'customer_avg_order_size']) AS feature,
       unnest([postal_code, state, sub_category, category, customer_id]) AS lookup_key,
       unnest([margin, total_sales, margin, discount, total_sales]) AS x
FROM (SELECT *, if(total_sales > 0, total_profit / total_sales, 0) AS margin FROM {{augmented_lines}})
WHERE order_date IS NOT NULL
