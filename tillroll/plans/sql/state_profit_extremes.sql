WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_profit DESC, state) AS place, count(*) OVER () AS n_states
    FROM (SELECT state, sum(total_profit) AS total_profit FROM order_lines GROUP BY state)
    WHERE state IS NOT NULL
)
SELECT 'top' AS side, place::INTEGER AS rank_no, state, total_profit FROM ranked WHERE place <= 10
UNION ALL
SELECT 'bottom', (n_states + 1 - place)::INTEGER, state, total_profit FROM ranked WHERE place > n_states - 10
