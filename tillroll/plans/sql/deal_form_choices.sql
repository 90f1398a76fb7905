SELECT *
FROM (
    SELECT 'customer_id' AS field_name, '' AS parent, 'New Customer' AS choice
    UNION SELECT 'customer_id', '', customer_id FROM order_lines
    UNION SELECT 'segment', '', segment FROM order_lines
    UNION SELECT 'region', '', region FROM order_lines
    UNION SELECT 'category', '', category FROM order_lines
    UNION SELECT 'state', region, state FROM order_lines
    UNION SELECT 'postal_code', state, postal_code FROM order_lines
    UNION SELECT 'sub_category', category, sub_category FROM order_lines
)
WHERE parent IS NOT NULL AND choice IS NOT NULL
