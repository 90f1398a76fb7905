-- Each non-null text of the raw export with its count, its rank and its column's totals.
SELECT column_name, column_value,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INTEGER AS rank_no,
       count(*) AS n_rows,
       count(*) OVER (PARTITION BY column_name) AS n_distinct,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT (SELECT * EXCLUDE (row_id, postal_code, sales_price, quantity, discount, profit) FROM raw_order_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
