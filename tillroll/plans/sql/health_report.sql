WITH layout AS (
    SELECT column_name, ordinal_position::INTEGER AS column_no, if(data_type = 'VARCHAR', 'text', 'numeric') AS kind,
           (SELECT count(*) FROM raw_order_lines) AS n_rows,
           (SELECT count(*) - count(DISTINCT line) FROM raw_order_lines AS line) AS n_duplicate_rows
    FROM information_schema.columns
    WHERE table_name = 'raw_order_lines'
), figures AS (
    SELECT column_name, sum(n_rows)::BIGINT AS n_values, count(*) AS n_distinct,
           arg_min(column_value, rank_no) AS top_value, max(n_rows) AS top_count
    FROM {{raw_text_counts}}
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) AS n_values, count(DISTINCT x) AS n_distinct,
           min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value
    FROM {{raw_numbers}}
    GROUP BY column_name
)
SELECT layout.*, n_rows - coalesce(n_values, 0) AS n_null, coalesce(n_distinct, 0) AS n_distinct,
       top_value, top_count, min_value, mean_value, max_value
FROM layout LEFT JOIN figures USING (column_name)
