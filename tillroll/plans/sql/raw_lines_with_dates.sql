-- Every raw line, with its two dates also parsed.
SELECT *,
       if(regexp_full_match(order_date, '\d\d?/\d\d?/\d\d'), try_strptime(order_date, '%d/%m/%y')::DATE, NULL) AS ordered,
       if(regexp_full_match(ship_date, '\d\d?/\d\d?/\d\d'), try_strptime(ship_date, '%d/%m/%y')::DATE, NULL) AS shipped
FROM raw_order_lines
