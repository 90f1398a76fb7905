WITH cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS line_no, COLUMNS('price|quantity|discount|profit|days|total')::DOUBLE
             FROM order_lines)
    ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE x
)
SELECT a.column_name AS column_a, b.column_name AS column_b, nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (line_no)
GROUP BY ALL
