WITH folds AS (
    SELECT model_name, fold,
           avg((predicted_class = if(actual_profit > 0, 1, 0))::INTEGER) AS accuracy,
           1 - sum((predicted_profit - actual_profit) ^ 2) / nullif(regr_sxx(predicted_profit, actual_profit), 0) AS r2
    FROM (SELECT DISTINCT * FROM holdout_scores)
    GROUP BY ALL
)
SELECT model_name, metric, count(score)::INTEGER AS n_folds, avg(score) AS mean_score, stddev_pop(score) AS std_score,
       if(metric = 'accuracy', mean_score > 0.8 AND std_score < 0.05, mean_score > 0.6 AND std_score < 0.1) IS TRUE AS passed
FROM folds UNPIVOT INCLUDE NULLS (score FOR metric IN (accuracy, r2))
GROUP BY model_name, metric
