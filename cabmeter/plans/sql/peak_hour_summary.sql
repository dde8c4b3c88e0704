SELECT pickup_date, peak_hour_flag, count(*) AS trip_count, avg(speed_mph) AS avg_speed_mph,
       avg(fare_amount) AS avg_fare_amount, avg(trip_duration_minutes) AS avg_trip_duration,
       sum(total_amount) AS total_revenue
FROM silver GROUP BY pickup_date, peak_hour_flag
