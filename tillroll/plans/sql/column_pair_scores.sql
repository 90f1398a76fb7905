WITH cells AS MATERIALIZED {{compared_cells}}, pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.is_real, a.x AS xa, b.x AS xb, a.t AS ta, b.t AS tb
    FROM cells AS a JOIN cells AS b USING (line_no)
    WHERE a.column_name < b.column_name AND (a.x IS NULL) = (b.x IS NULL)
), shares AS (
    SELECT column_a, column_b, r / sum(r) OVER pair AS real_share, s / sum(s) OVER pair AS synthetic_share
    FROM (SELECT column_a, column_b, ta, tb, count(*) FILTER (is_real) AS r, count(*) FILTER (NOT is_real) AS s
          FROM pairs WHERE ta IS NOT NULL GROUP BY ALL)
    WINDOW pair AS (PARTITION BY column_a, column_b)
)
SELECT column_a, column_b, 'correlation' AS metric,
       nullif(corr(xa, xb) FILTER (is_real), 'NaN'::DOUBLE) AS real_correlation,
       nullif(corr(xa, xb) FILTER (NOT is_real), 'NaN'::DOUBLE) AS synthetic_correlation,
       1 - abs(real_correlation - synthetic_correlation) / 2 AS score
FROM pairs
WHERE xa IS NOT NULL
GROUP BY column_a, column_b
UNION ALL
SELECT column_a, column_b, 'contingency', NULL, NULL, 1 - sum(abs(real_share - synthetic_share)) / 2
FROM shares
GROUP BY column_a, column_b
