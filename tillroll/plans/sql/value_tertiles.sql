WITH customers AS (
    SELECT customer_id, round(sum(total_sales), 2) AS monetary
    FROM order_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), edges AS (
    SELECT DISTINCT v[thirds // 3 + 1] + (v[(thirds + 2) // 3 + 1] - v[thirds // 3 + 1]) * (thirds % 3) / 3 AS edge
    FROM (SELECT list(monetary ORDER BY monetary) AS v, unnest([0, 1, 2, 3]) * (count(*) - 1) AS thirds FROM customers)
), tiers AS (
    SELECT (row_number() OVER upwards - 1)::INTEGER AS tier, edge AS tier_low,
           coalesce(lead(edge) OVER upwards, edge) AS tier_high
    FROM edges
    WINDOW upwards AS (ORDER BY edge)
)
SELECT * FROM customers JOIN tiers ON monetary <= tier_high AND (monetary > tier_low OR tier = 0)
