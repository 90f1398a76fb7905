-- One row per non-null number of the raw export.
UNPIVOT (SELECT COLUMNS(['row_id', 'postal_code', 'sales_price', 'quantity', 'discount', 'profit'])::DOUBLE
         FROM raw_order_lines)
ON COLUMNS(*) INTO NAME column_name VALUE x
