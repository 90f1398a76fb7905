SELECT *, (shape_score + pair_score) / 2 AS overall_score, overall_score >= 0.75 AS passed
FROM (
    SELECT (SELECT count(*) FROM order_lines) AS n_real,
           (SELECT count(*) FROM synthetic_lines) AS n_synthetic,
           (SELECT avg(score) FROM {{column_shape_scores}}) AS shape_score,
           (SELECT avg(score) FROM {{column_pair_scores}}) AS pair_score
)
