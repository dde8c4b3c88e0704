SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip, avg(speed_mph) AS avg_speed_mph,
       count(*) FILTER (WHERE payment_type = 1) / count(*) * 100 AS card_pct,
       count(*) FILTER (WHERE is_airport_pickup) / count(*) * 100 AS airport_pickup_pct,
       count(DISTINCT PULocationID) AS active_pickup_zones
FROM silver GROUP BY pickup_date
