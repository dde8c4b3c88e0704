, a AS (
    SELECT pickup_date, trip_id, count(*) AS n, max(trip_distance) AS distance
    FROM silver WHERE starts_with(source_file, 'yellow_tripdata_2024-') GROUP BY ALL
),
d AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, trip_id, count(*) AS n FROM demand_clean GROUP BY ALL
)
SELECT pickup_date, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS analytics_trips,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS demand_trips,
       CAST(coalesce(sum(a.n - 1), 0) AS BIGINT) AS resent_copies,
       count(*) FILTER (a.n IS NOT NULL AND d.n IS NOT NULL) AS in_both,
       count(*) FILTER (d.n IS NULL AND distance <= 0.1) AS too_short,
       count(*) FILTER (d.n IS NULL AND distance > 0.1) AS merged,
       count(*) FILTER (a.n IS NULL) AS demand_only
FROM a FULL JOIN d USING (pickup_date, trip_id)
GROUP BY pickup_date
