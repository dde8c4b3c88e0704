, long_form AS (
    SELECT is_training, 'target_total_amount' AS feature, CAST(target_total_amount AS DOUBLE) AS v FROM training
    UNION ALL SELECT is_training, 'trip_distance', CAST(trip_distance AS DOUBLE) FROM training
    UNION ALL SELECT is_training, 'trip_duration_minutes', CAST(trip_duration_minutes AS DOUBLE) FROM training
    UNION ALL SELECT is_training, 'speed_mph', CAST(speed_mph AS DOUBLE) FROM training
    UNION ALL SELECT is_training, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM training
    UNION ALL SELECT is_training, 'pickup_hour', CAST(pickup_hour AS DOUBLE) FROM training
)
SELECT feature, is_training, count(v) AS rows, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM long_form GROUP BY feature, is_training
