WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text, '(("([^"]|"")*"|[^",]*),){20}("([^"]|"")*"|[^",]*)') AS laid_out,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM export_lines
    WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT line_id,
           CASE WHEN NOT laid_out THEN 'bad_layout'
                WHEN fields[1] IS NULL
                  OR len([x FOR x IN [fields[1], fields[12]] IF x IS NOT NULL
                          AND (NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS BIGINT) IS NULL)]) > 0
                  OR len([x FOR x IN fields[18:21] IF NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')]) > 0
                THEN 'bad_value'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT line_id, status, f[1]::BIGINT AS row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date,
       f[5] AS ship_mode, f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment, f[9] AS country, f[10] AS city,
       f[11] AS state, f[12]::BIGINT AS postal_code, f[13] AS region, f[14] AS product_id, f[15] AS category,
       f[16] AS sub_category, f[17] AS product_name, f[18]::DOUBLE AS sales_price, f[19]::DOUBLE AS quantity,
       f[20]::DOUBLE AS discount, f[21]::DOUBLE AS profit
FROM judged
