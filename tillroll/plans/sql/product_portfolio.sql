WITH products AS (
    SELECT product_name, sum(quantity)::BIGINT AS total_quantity, avg(total_profit) AS avg_line_profit
    FROM order_lines
    WHERE product_name IS NOT NULL
    GROUP BY product_name
    HAVING total_quantity > 0
), placed AS (
    SELECT *, ['Dogs', 'Question Marks', 'Cash Cows', 'Stars'][
                  1 + if(avg_line_profit >= median(avg_line_profit) OVER (), 1, 0)
                    + if(total_quantity >= median(total_quantity) OVER (), 2, 0)] AS quadrant
    FROM products
)
SELECT *, count(*) OVER (PARTITION BY quadrant) AS quadrant_size FROM placed
