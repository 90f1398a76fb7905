WITH owned AS (
    SELECT DISTINCT customer_id, product_name FROM order_lines
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
), pairs AS {{product_pair_counts}}, directed AS (
    SELECT product_a AS because_of, product_b AS product_name, n_orders AS n_both FROM pairs
    UNION ALL
    SELECT product_b, product_a, n_orders FROM pairs
), items AS (
    SELECT product_name AS because_of, count(DISTINCT order_id) AS n FROM order_lines GROUP BY product_name
), reasons AS (
    SELECT customer_id, directed.*, n_both / n AS confidence
    FROM directed JOIN items USING (because_of) JOIN owned ON owned.product_name = directed.because_of
), candidates AS (
    SELECT * FROM reasons ANTI JOIN owned USING (customer_id, product_name)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_name ORDER BY confidence DESC, n_both DESC, because_of
    ) = 1
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, n_both DESC, product_name))::INTEGER AS rank_no,
       product_name, because_of, n_both, confidence
FROM candidates
QUALIFY rank_no <= 5
