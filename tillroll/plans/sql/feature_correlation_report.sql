WITH lines AS (
    SELECT *, sales_price * quantity AS sales, if(sales > 0, profit * quantity / sales, 0) AS margin
    FROM {{raw_lines_with_dates}}
    WHERE ordered IS NOT NULL
), features AS (
    SELECT row_number() OVER () AS line_no,
           margin AS profit_margin,
           month(ordered)::DOUBLE AS month_of_year,
           if(customer_id IS NULL, NULL, ordered - min(ordered) OVER customer)::DOUBLE AS days_since_first_order,
           if(postal_code IS NULL, NULL, avg(margin) OVER (PARTITION BY postal_code)) AS postal_code_profitability,
           if(state IS NULL, NULL, coalesce(sum(sales) OVER (PARTITION BY state), 0)) AS state_sales_volume,
           if(sub_category IS NULL, NULL, avg(margin) OVER (PARTITION BY sub_category)) AS subcategory_avg_margin,
           if(category IS NULL, NULL, avg(discount) OVER (PARTITION BY category)) AS category_avg_discount,
           if(customer_id IS NULL, NULL, avg(sales) OVER customer) AS customer_avg_order_size
    FROM lines
    WINDOW customer AS (PARTITION BY customer_id)
), cells AS MATERIALIZED (
    SELECT line_no, feature, coalesce(x, median(x) OVER (PARTITION BY feature)) AS x
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (line_no)
GROUP BY ALL
