WITH lines AS {{fenced_lines}}, steps AS (
    SELECT 'sales_price' AS column_name, 1 AS step_no, sales_price AS x, price_q1 AS q1, price_q3 AS q3 FROM lines
    UNION ALL
    SELECT 'profit', 2, profit, profit_q1, profit_q3 FROM lines WHERE price_kept
)
SELECT column_name, step_no, count(*) AS n_in, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (x < lower_fence) AS n_below,
       count(*) FILTER (x > upper_fence) AS n_above,
       count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (x BETWEEN lower_fence AND upper_fence) AS n_kept
FROM (SELECT *, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence FROM steps)
GROUP BY ALL
