SELECT pickup_date, PULocationID, DOLocationID, count(*) AS route_trip_count,
       avg(trip_distance) AS avg_route_distance, avg(trip_duration_minutes) AS avg_route_duration,
       avg(fare_amount) AS avg_route_fare, avg(speed_mph) AS avg_route_speed,
       min(trip_duration_minutes) AS min_route_duration, max(trip_duration_minutes) AS max_route_duration
FROM silver GROUP BY pickup_date, PULocationID, DOLocationID
HAVING count(*) >= 5
