SELECT * EXCLUDE (line_id, status), line_id, count(*) OVER (PARTITION BY row_id) AS n_versions
FROM {{read_csv_export}}
WHERE status = 'ok'
QUALIFY line_id = max(line_id) OVER (PARTITION BY row_id)
