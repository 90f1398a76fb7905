-- The repaired lines with the export's median quantity, its quartiles, and which outlier steps each line survives.
WITH priced AS (
    SELECT *,
           median(quantity) OVER () AS median_quantity,
           quantile_cont(sales_price, 0.25) OVER () AS price_q1,
           quantile_cont(sales_price, 0.75) OVER () AS price_q3
    FROM {{repaired_lines}}
), first_step AS (
    SELECT *, coalesce(sales_price BETWEEN price_q1 - 3 * (price_q3 - price_q1)
                                       AND price_q3 + 3 * (price_q3 - price_q1), false) AS price_kept
    FROM priced
), second_step AS (
    SELECT *,
           quantile_cont(if(price_kept, profit, NULL), 0.25) OVER () AS profit_q1,
           quantile_cont(if(price_kept, profit, NULL), 0.75) OVER () AS profit_q3
    FROM first_step
)
SELECT *, price_kept AND coalesce(profit BETWEEN profit_q1 - 3 * (profit_q3 - profit_q1)
                                             AND profit_q3 + 3 * (profit_q3 - profit_q1), false) AS kept
FROM second_step
