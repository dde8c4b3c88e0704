, valid AS (
    SELECT * FROM demand_raw
    WHERE passenger_count > 0 AND trip_distance > 0.1 AND fare_amount > 0
      AND tpep_pickup_datetime < tpep_dropoff_datetime
),
keyed AS (
    SELECT tpep_pickup_datetime, PULocationID, count(*) AS n, count(DISTINCT trip_id) AS ids, min(trip_id) AS kept_id
    FROM valid GROUP BY ALL
),
kept_copies AS (
    SELECT k.tpep_pickup_datetime, k.PULocationID, k.n, k.ids, count(*) AS kc
    FROM keyed k JOIN valid v
      ON v.tpep_pickup_datetime = k.tpep_pickup_datetime
     AND v.PULocationID IS NOT DISTINCT FROM k.PULocationID AND v.trip_id = k.kept_id
    GROUP BY ALL
)
SELECT PULocationID, sum(n) AS input_rows, count(*) AS kept_rows, sum(n) - count(*) AS removed_rows,
       sum(kc - 1) AS removed_repeats, sum(ids - 1) AS merged_trips
FROM kept_copies GROUP BY PULocationID HAVING sum(n) - count(*) > 0
