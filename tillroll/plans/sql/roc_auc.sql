-- The Mann-Whitney statistic, from ranks that ties share.
WITH ranked AS (
    SELECT model_name, if(p_profitable IS NULL, NULL, actual_profit > 0) AS positive,
           rank() OVER (PARTITION BY model_name ORDER BY p_profitable NULLS LAST)
               + (count(*) OVER (PARTITION BY model_name, p_profitable) - 1) / 2 AS mid_rank
    FROM (SELECT DISTINCT * FROM holdout_scores)
)
SELECT model_name, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY model_name
