SELECT 'real' AS origin, row_id AS source_id, * EXCLUDE (row_id) FROM order_lines
UNION ALL BY NAME
SELECT 'synthetic' AS origin, sample_no AS source_id, 'SYNTH_' || sample_no AS customer_id,
       'Synthetic Product' AS product_name, * EXCLUDE (sample_no)
FROM synthetic_lines
