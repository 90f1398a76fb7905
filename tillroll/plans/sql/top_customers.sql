SELECT (row_number() OVER (ORDER BY total_profit DESC, customer_id))::INTEGER AS rank_no, *
FROM {{customer_summary}}
QUALIFY rank_no <= 20
