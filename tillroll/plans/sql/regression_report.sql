SELECT model_name, count(miss) AS n_scored, count(*) - count(miss) AS n_missing,
       1 - sum(miss * miss) / nullif(regr_sxx(miss, actual_profit), 0) AS r2,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT DISTINCT *, predicted_profit - actual_profit AS miss FROM holdout_scores)
GROUP BY model_name
