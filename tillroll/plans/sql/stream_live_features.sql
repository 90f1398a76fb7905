SELECT * EXCLUDE (segment, region, state, category, sub_category, quantity, sales_price, discount)
FROM {{live_features}}
