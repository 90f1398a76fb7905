WITH lines AS (
    SELECT order_id, region, state AS top_state, state AS bottom_state, segment || '|' || category AS segment_category,
           customer_id AS top_customer, strftime(ordered, '%Y-%m') AS month, date_trunc('month', ordered) AS month_start,
           coalesce(sales_price * quantity, median(sales_price * quantity) OVER ()) AS sales,
           coalesce(profit * quantity, median(profit * quantity) OVER ()) AS gain
    FROM {{raw_lines_with_dates}}
    WHERE ordered IS NOT NULL
), entries AS (
    FROM (UNPIVOT lines ON region, top_state, bottom_state, segment_category, top_customer, month
          INTO NAME section VALUE label)
    UNION ALL BY NAME
    SELECT 'month' AS section,
           strftime(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)), '%Y-%m') AS label
    FROM lines
), totals AS (
    SELECT section, label, coalesce(sum(sales), 0) AS total_sales, coalesce(sum(gain), 0) AS total_profit,
           count(DISTINCT order_id) AS order_count
    FROM entries
    GROUP BY ALL
)
SELECT *
FROM totals
QUALIFY section IN ('region', 'segment_category', 'month')
     OR row_number() OVER (PARTITION BY section ORDER BY if(section = 'bottom_state', 1, -1) * total_profit, label)
        <= if(section = 'top_customer', 20, 10)
