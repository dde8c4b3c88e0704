SELECT pickup_date, pickup_day_of_week, time_of_day, count(*) AS trip_count,
       avg(trip_distance) AS avg_trip_distance, avg(trip_duration_minutes) AS avg_trip_duration,
       avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount, avg(speed_mph) AS avg_speed_mph,
       sum(total_amount) AS total_revenue,
       count(DISTINCT PULocationID) AS unique_pickup_locations,
       count(DISTINCT DOLocationID) AS unique_dropoff_locations,
       count(*) FILTER (WHERE payment_type = 1) AS credit_card_count,
       count(*) FILTER (WHERE payment_type = 2) AS cash_count,
       count(*) FILTER (WHERE payment_type = 1) / count(*) * 100 AS credit_card_pct,
       count(*) FILTER (WHERE payment_type = 2) / count(*) * 100 AS cash_pct
FROM silver GROUP BY pickup_date, pickup_day_of_week, time_of_day
