WITH items AS {{subcategory_support}}, cells AS (
    SELECT item_a, item_b, pairs.n_orders AS n_both, x.support AS support_a, y.support AS support_b,
           (SELECT count(DISTINCT order_id) FROM order_lines)::DOUBLE AS n,
           n_both::DOUBLE AS a, x.n_orders - a AS b, y.n_orders - a AS c
    FROM {{subcategory_pairs}} AS pairs
    JOIN items AS x ON x.sub_category = item_a
    JOIN items AS y ON y.sub_category = item_b
), rules AS (
    SELECT item_a, item_b, n_both, a / n AS support, support_a, support_b, support / (support_a * support_b) AS lift,
           support / support_a AS confidence_ab, support / support_b AS confidence_ba,
           n * greatest(0, abs(a * d - b * c) - n / 2) ^ 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
    FROM (SELECT *, n - a - b - c AS d FROM cells)
    WHERE a / n >= 0.01
), tails AS (
    -- The tail probability is the mean of exp(-chi_square / (2 sin^2)) over a quarter turn (Craig's formula).
    SELECT *, list_avg([exp(-chi_square / 2 / sin((step + 0.5) * pi() / 200000) ^ 2) FOR step IN range(100000)]) AS tail
    FROM rules
)
SELECT * EXCLUDE (tail), if(tail < 1e-300, 0, tail) AS p_value FROM tails
