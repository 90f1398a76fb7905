SELECT column_name, rank_no, column_value, n_rows, n_distinct FROM {{raw_text_counts}} WHERE rank_no <= 5
