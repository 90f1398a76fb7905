-- The distinct, dated raw lines after the rules that need no other row.
WITH lines AS (
    SELECT DISTINCT *,
           shipped - ordered AS days,
           string_split(order_id, '-')[2] IS DISTINCT FROM year(ordered)::VARCHAR AS wrong_id,
           regexp_replace(state, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare_state
    FROM {{raw_lines_with_dates}}
    WHERE ordered IS NOT NULL
)
SELECT row_id,
       if(wrong_id, 'CA-' || year(ordered) || '-' || string_split(order_id, '-')[3], order_id) AS order_id,
       ordered AS order_date,
       if(days BETWEEN 0 AND 90, shipped, NULL) AS ship_date,
       coalesce(ship_mode, CASE days WHEN 0 THEN 'Same Day' WHEN 7 THEN 'Standard Class' END) AS ship_mode,
       customer_id, segment, country, city,
       CASE bare_state WHEN 'CA' THEN 'California' WHEN 'NY' THEN 'New York' WHEN 'TX' THEN 'Texas'
                       WHEN 'NJ' THEN 'New Jersey' WHEN 'WA\' THEN 'Washington' ELSE bare_state END AS state,
       printf('%05d', postal_code) AS postal_code,
       region, product_id, category, sub_category, product_name,
       abs(sales_price) AS sales_price, quantity, discount, profit,
       if(days BETWEEN 0 AND 90, days, NULL)::INTEGER AS days_to_ship,
       {'order_id': lines.order_id, 'wrong_id': wrong_id, 'ship_mode': lines.ship_mode, 'days': days} AS raw
FROM lines
