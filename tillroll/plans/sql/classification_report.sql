WITH counts AS (
    SELECT model_name, class_label, count(*) FILTER (truth = class_label) AS n_actual,
           count(*) FILTER (predicted_class = class_label) AS n_predicted,
           count(*) FILTER (truth = class_label AND predicted_class = class_label) AS n_correct
    FROM (SELECT DISTINCT *, if(actual_profit > 0, 1, 0) AS truth, unnest([0, 1]) AS class_label FROM holdout_scores)
    WHERE predicted_class IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(n_correct / nullif(n_actual, 0), 0) AS recall_score,
       coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS f1_score,
       sum(n_correct) OVER model / sum(n_actual) OVER model AS accuracy,
       sum(f1_score * n_actual) OVER model / sum(n_actual) OVER model AS weighted_f1
FROM counts
WINDOW model AS (PARTITION BY model_name)
