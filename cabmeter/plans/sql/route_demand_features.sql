SELECT PULocationID, DOLocationID, CAST(pickup_date + CAST(d.days AS INTEGER) AS DATE) AS feature_date,
       count(*) AS route_trips_prior_7d, avg(fare_amount) AS route_avg_fare_prior_7d
FROM silver CROSS JOIN (SELECT unnest(range(1, 8)) AS days) d
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL
