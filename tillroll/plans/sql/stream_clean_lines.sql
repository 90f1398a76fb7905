WITH history AS (
    SELECT median(quantity) AS median_quantity,
           quantile_cont(sales_price, [0.25, 0.75]) AS prices,
           quantile_cont(profit, [0.25, 0.75]) AS profits
    FROM order_lines
), lines AS (
    SELECT * EXCLUDE (raw) REPLACE (trunc(coalesce(quantity, (SELECT median_quantity FROM history)))::INTEGER AS quantity),
           (SELECT prices FROM history) AS prices,
           (SELECT profits FROM history) AS profits
    FROM {{repaired_lines}}
)
SELECT * EXCLUDE (prices, profits),
       sales_price / nullif(1 - discount, 0) AS original_price,
       quantity * sales_price AS total_sales,
       quantity * profit AS total_profit,
       quantity * (original_price - sales_price) AS total_discount,
       (sales_price BETWEEN prices[1] - 3 * (prices[2] - prices[1]) AND prices[2] + 3 * (prices[2] - prices[1])
        AND profit BETWEEN profits[1] - 3 * (profits[2] - profits[1]) AND profits[2] + 3 * (profits[2] - profits[1])
       ) IS NOT TRUE AS is_outlier
FROM lines
