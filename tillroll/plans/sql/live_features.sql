WITH h AS (SELECT *, if(total_sales > 0, total_profit / total_sales, 0) AS margin FROM order_lines),
     r AS (SELECT DISTINCT *, nullif(customer_id, 'New Customer') AS buyer FROM deal_requests)
SELECT request_id, segment, region, state, category, sub_category, quantity, sales_price, discount,
       month(requested_at)::INTEGER AS month_of_year,
       coalesce(requested_at::DATE - (SELECT min(order_date) FROM h WHERE h.customer_id = r.buyer),
                0)::INTEGER AS days_since_first_order,
       coalesce((SELECT avg(margin) FROM h WHERE h.postal_code = r.postal_code),
                (SELECT avg(margin) FROM h)) AS postal_code_profitability,
       coalesce((SELECT sum(total_sales) FROM h WHERE h.state = r.state),
                (SELECT avg(total_sales) FROM h)) AS state_sales_volume,
       coalesce((SELECT avg(margin) FROM h WHERE h.sub_category = r.sub_category),
                (SELECT avg(margin) FROM h)) AS subcategory_avg_margin,
       coalesce((SELECT avg(h.discount) FROM h WHERE h.category = r.category),
                (SELECT avg(h.discount) FROM h)) AS category_avg_discount,
       coalesce((SELECT avg(total_sales) FROM h WHERE h.customer_id = r.buyer),
                (SELECT avg(total_sales) FROM h)) AS customer_avg_order_size
FROM r
