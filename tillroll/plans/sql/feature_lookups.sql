SELECT feature, lookup_key, if(feature = 'state_sales_volume', sum(x), avg(x)) AS feature_value, count(*) AS n_lines,
       any_value(overall) AS default_value
FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS overall FROM {{feature_entries}} WHERE origin = 'real')
WHERE lookup_key IS NOT NULL
GROUP BY feature, lookup_key
