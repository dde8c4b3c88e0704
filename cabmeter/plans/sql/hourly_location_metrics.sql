SELECT pickup_date, pickup_hour, PULocationID, count(*) AS trip_count,
       avg(trip_distance) AS avg_trip_distance, avg(trip_duration_minutes) AS avg_trip_duration,
       avg(fare_amount) AS avg_fare_amount, avg(total_amount) AS avg_total_amount,
       avg(speed_mph) AS avg_speed_mph, avg(passenger_count) AS avg_passenger_count,
       sum(total_amount) AS total_revenue,
       count(*) FILTER (WHERE is_airport_pickup) AS airport_pickup_count,
       count(*) FILTER (WHERE is_airport_dropoff) AS airport_dropoff_count,
       count(*) FILTER (WHERE is_airport_pickup) / count(*) * 100 AS airport_pickup_pct,
       count(*) FILTER (WHERE is_airport_dropoff) / count(*) * 100 AS airport_dropoff_pct
FROM silver GROUP BY pickup_date, pickup_hour, PULocationID
