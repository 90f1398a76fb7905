WITH ids AS (
    SELECT row_id, count(*) AS n_rows, count(DISTINCT line) AS n_versions
    FROM raw_order_lines AS line
    GROUP BY row_id
    HAVING count(*) > 1
), cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM raw_order_lines SEMI JOIN ids USING (row_id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), differing AS (
    SELECT row_id, list(column_name ORDER BY column_name) AS differing_columns
    FROM (SELECT row_id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1)
    GROUP BY row_id
)
SELECT row_id, n_rows, n_versions, n_rows - n_versions AS n_copies, coalesce(differing_columns, []) AS differing_columns
FROM ids LEFT JOIN differing USING (row_id)
