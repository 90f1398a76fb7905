SELECT segment_label, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
       (row_number() OVER (ORDER BY avg(monetary) DESC, segment_label))::INTEGER AS value_rank,
       ['Super Loyalists', 'High Spenders', 'Dormant Customers'][value_rank] AS persona
FROM {{customer_rfm}} JOIN segment_labels USING (customer_id)
GROUP BY segment_label
