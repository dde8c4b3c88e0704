, named AS (
    SELECT s.pickup_date, s.PULocationID AS zone_id, z.Borough AS borough, z.Zone AS zone_name, s.total_amount, s.fare_amount
    FROM silver s LEFT JOIN taxi_zones z ON z.LocationID = s.PULocationID
)
SELECT pickup_date, 'city' AS level, CAST(NULL AS VARCHAR) AS borough, CAST(NULL AS INTEGER) AS zone_id,
       CAST(NULL AS VARCHAR) AS zone_name, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare_amount
FROM named GROUP BY pickup_date
UNION ALL
SELECT pickup_date, 'borough', borough, NULL, NULL, count(*), sum(total_amount), avg(fare_amount)
FROM named GROUP BY pickup_date, borough
UNION ALL
SELECT pickup_date, 'zone', borough, zone_id, zone_name, count(*), sum(total_amount), avg(fare_amount)
FROM named GROUP BY pickup_date, borough, zone_id, zone_name
