WITH cleaned AS {{ingest_and_clean}}
SELECT *, 'kept' AS merge_action FROM order_lines ANTI JOIN cleaned USING (row_id)
UNION ALL
SELECT *, if(row_id IN (SELECT row_id FROM order_lines), 'replaced', 'inserted') FROM cleaned
