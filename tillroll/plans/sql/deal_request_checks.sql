SELECT request_id, [field FOR field IN [
    if(category IN (SELECT category FROM order_lines), NULL, 'category'),
    if(customer_id = 'New Customer' OR customer_id IN (SELECT customer_id FROM order_lines), NULL, 'customer_id'),
    if(discount BETWEEN 0 AND 1, NULL, 'discount'),
    if(postal_code IN (SELECT postal_code FROM order_lines WHERE state = deal.state), NULL, 'postal_code'),
    if(quantity >= 1, NULL, 'quantity'),
    if(region IN (SELECT region FROM order_lines), NULL, 'region'),
    if(sales_price BETWEEN min_price AND max_price, NULL, 'sales_price'),
    if(segment IN (SELECT segment FROM order_lines), NULL, 'segment'),
    if(state IN (SELECT state FROM order_lines WHERE region = deal.region), NULL, 'state'),
    if(sub_category IN (SELECT sub_category FROM order_lines WHERE category = deal.category), NULL, 'sub_category')
] IF field IS NOT NULL] AS invalid_fields
FROM (SELECT DISTINCT * FROM deal_requests) AS deal
LEFT JOIN {{price_bounds}} USING (sub_category)
