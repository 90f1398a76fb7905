WITH lines AS (
    SELECT raw.order_id AS old_order_id, year(order_date)::INTEGER AS order_year, order_id AS new_order_id, raw.wrong_id,
           count(DISTINCT raw.order_id) OVER (PARTITION BY order_id) AS n_originals
    FROM {{repaired_lines}}
    WHERE raw.order_id IS NOT NULL
)
SELECT old_order_id, order_year, new_order_id, count(*) AS n_lines,
       bool_or(new_order_id IS NOT NULL AND n_originals > 1) AS merges
FROM lines
WHERE wrong_id
GROUP BY ALL
