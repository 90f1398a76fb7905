-- One row per non-null value of the columns that real and synthetic lines share: as x for numbers and dates, else as t.
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, origin = 'real' AS is_real,
           ship_mode, segment, city, state, postal_code, region, category, sub_category,
           (COLUMNS('_date') - DATE '1970-01-01')::DOUBLE, COLUMNS('price|quantity|discount|profit|days|total')::DOUBLE
    FROM {{augmented_lines}}
)
SELECT line_no, is_real, column_name, x
FROM (UNPIVOT lines ON COLUMNS('_date|price|quantity|discount|profit|days|total') INTO NAME column_name VALUE x)
UNION ALL BY NAME
SELECT line_no, is_real, column_name, t
FROM (UNPIVOT lines ON ship_mode, segment, city, state, postal_code, region, category, sub_category
      INTO NAME column_name VALUE t)
