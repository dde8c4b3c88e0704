SELECT trip_id, is_training,
       CASE WHEN time_of_day = 'morning' THEN 1.0e0 ELSE 0.0e0 END AS time_morning,
       CASE WHEN time_of_day = 'afternoon' THEN 1.0e0 ELSE 0.0e0 END AS time_afternoon,
       CASE WHEN time_of_day = 'evening' THEN 1.0e0 ELSE 0.0e0 END AS time_evening,
       CASE WHEN time_of_day = 'night' THEN 1.0e0 ELSE 0.0e0 END AS time_night,
       CASE WHEN payment_type = 1 THEN 1.0e0 ELSE 0.0e0 END AS payment_credit,
       CASE WHEN payment_type = 2 THEN 1.0e0 ELSE 0.0e0 END AS payment_cash,
       CASE WHEN payment_type IN (3, 4, 5) THEN 1.0e0 ELSE 0.0e0 END AS payment_other,
       CAST(is_airport_pickup AS DOUBLE) AS airport_pickup_flag,
       CAST(is_airport_dropoff AS DOUBLE) AS airport_dropoff_flag,
       coalesce(least(trip_distance / 50.0e0, 1.0e0), 1.0e0) AS trip_distance_norm,
       coalesce(least(trip_duration_minutes / 120.0e0, 1.0e0), 1.0e0) AS trip_duration_norm,
       coalesce(least(speed_mph / 60.0e0, 1.0e0), 1.0e0) AS speed_norm
FROM training
