SELECT pickup_zone, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, hour, count(*) AS active_hours,
       avg(trip_count) AS mean_trips, max(trip_count) AS max_trips
FROM hourly_demand_rows GROUP BY ALL
