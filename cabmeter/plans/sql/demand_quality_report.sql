, c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE NOT coalesce(fare_amount > 0, false)) AS f1,
           count(*) FILTER (WHERE NOT coalesce(trip_distance > 0.1, false)) AS f2,
           count(*) FILTER (WHERE NOT coalesce(passenger_count > 0 AND passenger_count <= 8, false)) AS f3,
           count(*) FILTER (WHERE NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)) AS f4
    FROM demand_clean
)
SELECT 'valid_fare' AS rule, n AS checked_rows, f1 AS failed_rows, CASE WHEN n > 0 THEN (n - f1) / n END AS pass_rate FROM c
UNION ALL SELECT 'valid_distance', n, f2, CASE WHEN n > 0 THEN (n - f2) / n END FROM c
UNION ALL SELECT 'valid_passengers', n, f3, CASE WHEN n > 0 THEN (n - f3) / n END FROM c
UNION ALL SELECT 'valid_timestamp', n, f4, CASE WHEN n > 0 THEN (n - f4) / n END FROM c
