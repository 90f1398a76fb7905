UNPIVOT (
    SELECT (SELECT count(*) FROM raw_order_lines) AS rows_read,
           (SELECT count(*) - count(DISTINCT line) FROM raw_order_lines AS line) AS duplicates_dropped,
           (SELECT count(DISTINCT line) FROM raw_order_lines AS line) - count(*) AS bad_order_dates,
           count(*) FILTER (raw.wrong_id) AS order_ids_rewritten,
           count(*) FILTER (raw.days NOT BETWEEN 0 AND 90) AS bad_ship_dates,
           count(*) FILTER (raw.ship_mode IS NULL AND raw.days IN (0, 7)) AS ship_modes_filled,
           count(*) FILTER (quantity IS NULL) AS quantities_filled,
           count(*) FILTER (NOT price_kept) AS price_outliers,
           count(*) FILTER (price_kept AND NOT kept) AS profit_outliers,
           count(*) FILTER (kept) AS rows_kept
    FROM {{fenced_lines}}
) ON COLUMNS(*) INTO NAME metric VALUE n
