, tagged AS (
    SELECT pickup_date, PULocationID AS airport_zone, 'from' AS direction, fare_amount, total_amount,
           trip_duration_minutes FROM silver WHERE PULocationID IN (1, 132, 138)
    UNION ALL
    SELECT pickup_date, DOLocationID, 'to', fare_amount, total_amount, trip_duration_minutes
    FROM silver WHERE DOLocationID IN (1, 132, 138)
)
SELECT pickup_date, airport_zone, direction, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(total_amount) AS avg_total, avg(trip_duration_minutes) AS avg_minutes, sum(total_amount) AS revenue
FROM tagged GROUP BY ALL
