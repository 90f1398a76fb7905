SELECT (row_number() OVER (ORDER BY n_orders DESC, item_a, item_b))::INTEGER AS rank_no, *
FROM {{subcategory_pairs}}
QUALIFY rank_no <= 20
