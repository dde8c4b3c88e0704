SELECT *, trip_distance / (trip_duration_minutes / 60 + 0.1) AS speed_mph FROM demand_clean
