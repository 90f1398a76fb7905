WITH keys AS (
    SELECT feature, lookup_key, count(*) AS n_training, count(*) FILTER (origin = 'real') AS n_serving,
           if(feature = 'state_sales_volume', coalesce(sum(x), 0), avg(x)) AS training_value,
           if(feature = 'state_sales_volume', sum(real_x), avg(real_x)) AS looked_up,
           any_value(overall) AS fallback
    FROM (SELECT *, if(origin = 'real', x, NULL) AS real_x, avg(real_x) OVER (PARTITION BY feature) AS overall
          FROM {{feature_entries}})
    WHERE lookup_key IS NOT NULL AND feature <> 'customer_avg_order_size'
    GROUP BY feature, lookup_key
)
SELECT * EXCLUDE (looked_up, fallback), coalesce(looked_up, fallback) AS serving_value,
       looked_up IS NULL AS uses_default, serving_value - training_value AS gap
FROM keys
