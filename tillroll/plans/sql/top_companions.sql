WITH pairs AS {{product_pair_counts}}, directed AS (
    SELECT product_a AS product_name, product_b AS companion, n_orders AS n_both FROM pairs
    UNION ALL
    SELECT product_b, product_a, n_orders FROM pairs
), items AS (
    SELECT product_name AS item, count(DISTINCT order_id) AS n FROM order_lines GROUP BY product_name
)
SELECT product_name, (row_number() OVER (PARTITION BY product_name ORDER BY n_both DESC, companion))::INTEGER AS rank_no,
       companion, n_both, n_both / own.n AS confidence,
       confidence / (other.n / (SELECT count(DISTINCT order_id) FROM order_lines)) AS lift
FROM directed JOIN items AS own ON own.item = product_name JOIN items AS other ON other.item = companion
QUALIFY rank_no <= 5
