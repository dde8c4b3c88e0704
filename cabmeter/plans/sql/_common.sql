WITH bronze AS (
    SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee, source_file
    FROM yellow_trips
    UNION ALL
    SELECT trip_id, CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
           CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee AS Airport_fee, source_file
    FROM yellow_trips_2023
),
featured_all AS (
    SELECT b.*,
           (CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
            - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) / 60.0 AS trip_duration_minutes,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
           CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           PULocationID IN (1, 132, 138) AS is_airport_pickup,
           DOLocationID IN (1, 132, 138) AS is_airport_dropoff,
           CASE WHEN trip_distance < 2 THEN 'court' WHEN trip_distance < 10 THEN 'moyen' ELSE 'long' END
               AS trip_category,
           CASE WHEN passenger_count > 1 THEN 1 ELSE 0 END AS multi_passenger_flag
    FROM bronze b
),
featured_all2 AS (
    SELECT * EXCLUDE (trip_category, multi_passenger_flag, is_airport_pickup, is_airport_dropoff, pickup_day_of_week, pickup_date),
           CASE WHEN trip_duration_minutes > 0 THEN trip_distance / trip_duration_minutes * 60 ELSE 0.0 END
               AS speed_mph,
           pickup_day_of_week, pickup_date,
           CASE WHEN pickup_hour >= 6 AND pickup_hour < 12 THEN 'morning'
                WHEN pickup_hour >= 12 AND pickup_hour < 18 THEN 'afternoon'
                WHEN pickup_hour >= 18 AND pickup_hour < 22 THEN 'evening' ELSE 'night' END AS time_of_day,
           is_airport_pickup, is_airport_dropoff, trip_category,
           CASE WHEN pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19 THEN 1 ELSE 0 END
               AS peak_hour_flag,
           multi_passenger_flag
    FROM featured_all
),
featured_every AS (
    SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee, source_file, trip_duration_minutes, speed_mph, pickup_hour, pickup_day_of_week,
           pickup_date, time_of_day, is_airport_pickup, is_airport_dropoff, trip_category, peak_hour_flag,
           multi_passenger_flag,
           coalesce(trip_distance > 0 AND trip_distance < 100, false) AS ok_distance,
           coalesce(fare_amount > 0 AND fare_amount < 500, false) AS ok_fare,
           coalesce(passenger_count > 0 AND passenger_count <= 6, false) AS ok_passengers,
           coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) AS ok_timestamps,
           coalesce(trip_distance >= 0, false) AS ok_category,
           coalesce(peak_hour_flag IN (0, 1), false) AS ok_peak,
           coalesce(multi_passenger_flag IN (0, 1), false) AS ok_multi,
           coalesce(tip_amount >= 0 AND tip_amount < 100, false) AS ok_tip,
           coalesce(total_amount > 0 AND total_amount < 1000, false) AS ok_total
    FROM featured_all2
),
featured AS (
    SELECT * FROM featured_every WHERE VendorID IS NOT NULL
),
silver AS (
    SELECT * EXCLUDE (ok_distance, ok_fare, ok_passengers, ok_timestamps, ok_category, ok_peak, ok_multi,
                      ok_tip, ok_total)
    FROM featured
    WHERE ok_distance AND ok_fare AND ok_passengers AND ok_timestamps AND ok_category AND ok_peak AND ok_multi
),
split_keys AS (
    SELECT DISTINCT pickup_date, PULocationID FROM silver
),
m1 AS (
    SELECT pickup_date, PULocationID,
           CAST(42 AS BIGINT) AS seed,
           CAST((CAST(date_diff('day', DATE '1970-01-01', pickup_date) AS HUGEINT) + 4294967296) % 4294967296 AS BIGINT) AS x1,
           CAST((CAST(PULocationID AS HUGEINT) + 4294967296) % 4294967296 AS BIGINT) AS x2
    FROM split_keys
),
m2 AS (
    SELECT *, CAST((CAST(x1 AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT) AS k1a FROM m1
),
m3 AS (
    SELECT *, CAST((CAST((k1a * 32768) % 4294967296 + (k1a // 131072) AS HUGEINT) * 461845907) % 4294967296 AS BIGINT) AS k1 FROM m2
),
m4 AS (
    SELECT *, xor(seed, k1) AS a1 FROM m3
),
m5 AS (
    SELECT *, CAST((CAST((a1 * 8192) % 4294967296 + (a1 // 524288) AS HUGEINT) * 5 + 3864292196) % 4294967296 AS BIGINT) AS a2 FROM m4
),
m6 AS (
    SELECT *, xor(a2, 4) AS a3 FROM m5
),
m7 AS (
    SELECT *, CAST((CAST(xor(a3, a3 // 65536) AS HUGEINT) * 2246822507) % 4294967296 AS BIGINT) AS a4 FROM m6
),
m8 AS (
    SELECT *, CAST((CAST(xor(a4, a4 // 8192) AS HUGEINT) * 3266489909) % 4294967296 AS BIGINT) AS a5 FROM m7
),
m9 AS (
    SELECT *, xor(a5, a5 // 65536) AS h1 FROM m8
),
n2 AS (
    SELECT *, CAST((CAST(x2 AS HUGEINT) * 3432918353) % 4294967296 AS BIGINT) AS q1a FROM m9
),
n3 AS (
    SELECT *, CAST((CAST((q1a * 32768) % 4294967296 + (q1a // 131072) AS HUGEINT) * 461845907) % 4294967296 AS BIGINT) AS q1 FROM n2
),
n4 AS (
    SELECT *, xor(h1, q1) AS b1 FROM n3
),
n5 AS (
    SELECT *, CAST((CAST((b1 * 8192) % 4294967296 + (b1 // 524288) AS HUGEINT) * 5 + 3864292196) % 4294967296 AS BIGINT) AS b2 FROM n4
),
n6 AS (
    SELECT *, xor(b2, 4) AS b3 FROM n5
),
n7 AS (
    SELECT *, CAST((CAST(xor(b3, b3 // 65536) AS HUGEINT) * 2246822507) % 4294967296 AS BIGINT) AS b4 FROM n6
),
n8 AS (
    SELECT *, CAST((CAST(xor(b4, b4 // 8192) AS HUGEINT) * 3266489909) % 4294967296 AS BIGINT) AS b5 FROM n7
),
n9 AS (
    SELECT *, CASE WHEN PULocationID IS NULL THEN h1 ELSE xor(b5, b5 // 65536) END AS hu FROM n8
),
split_hash AS (
    SELECT pickup_date, PULocationID, CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END AS h
    FROM n9
),
training AS (
    SELECT s.trip_id, s.total_amount AS target_total_amount, s.trip_distance, s.trip_duration_minutes,
           s.speed_mph, s.passenger_count, s.pickup_hour, s.pickup_day_of_week, s.time_of_day, s.PULocationID,
           s.DOLocationID, s.is_airport_pickup, s.is_airport_dropoff, s.payment_type, s.RatecodeID,
           s.pickup_date, s.trip_category, s.peak_hour_flag, s.multi_passenger_flag,
           (k.h % 100) < 80 AS is_training, k.h AS _h
    FROM silver s JOIN split_hash k
      ON s.pickup_date = k.pickup_date AND s.PULocationID IS NOT DISTINCT FROM k.PULocationID
    WHERE s.trip_distance > 0 AND s.trip_distance < 100
      AND s.trip_duration_minutes > 0 AND s.trip_duration_minutes < 180
      AND s.total_amount > 0 AND s.total_amount < 500 AND s.fare_amount > 0
      AND s.passenger_count > 0 AND s.passenger_count <= 6
),
scored AS (
    SELECT *,
           3.0e0 + 2.5e0 * trip_distance + 0.5e0 * trip_duration_minutes
           + 2.0e0 * (CASE WHEN time_of_day = 'evening' THEN 1.0e0 ELSE 0.0e0 END)
           + 3.0e0 * (CASE WHEN time_of_day = 'night' THEN 1.0e0 ELSE 0.0e0 END)
           + 5.0e0 * (CASE WHEN is_airport_pickup THEN 1.0e0 ELSE 0.0e0 END)
           + 5.0e0 * (CASE WHEN is_airport_dropoff THEN 1.0e0 ELSE 0.0e0 END)
           + 0.5e0 * passenger_count
           + 0.8e0 * trip_distance * peak_hour_flag
           + 4.0e0 * (CASE WHEN trip_category = 'long' THEN 1.0e0 ELSE 0.0e0 END) AS predicted_total_amount
    FROM training
),
test_errors AS (
    SELECT trip_id, trip_distance, trip_duration_minutes, trip_category, peak_hour_flag, multi_passenger_flag,
           pickup_hour, time_of_day, is_airport_pickup, is_airport_dropoff, passenger_count,
           target_total_amount AS actual_total_amount, predicted_total_amount,
           predicted_total_amount - target_total_amount AS prediction_error,
           abs(predicted_total_amount - target_total_amount) AS absolute_error,
           abs(predicted_total_amount - target_total_amount) / target_total_amount * 100 AS error_percentage,
           CASE WHEN abs(predicted_total_amount - target_total_amount) > 10 THEN 1 ELSE 0 END AS high_error_flag,
           CASE WHEN predicted_total_amount - target_total_amount < 0 THEN 1 ELSE 0 END AS under_prediction_flag,
           CASE WHEN predicted_total_amount - target_total_amount > 0 THEN 1 ELSE 0 END AS over_prediction_flag,
           pickup_date, PULocationID
    FROM scored WHERE NOT is_training
),
demand_raw AS (
    SELECT * FROM bronze
    WHERE starts_with(source_file, 'yellow_tripdata_2024-') AND ends_with(source_file, '.parquet')
),
demand_clean AS (
    SELECT * EXCLUDE (rn),
           (CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
            - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) / 60.0 AS trip_duration_minutes
    FROM (
        SELECT *, row_number() OVER (PARTITION BY tpep_pickup_datetime, PULocationID ORDER BY trip_id) AS rn
        FROM demand_raw
        WHERE passenger_count > 0 AND trip_distance > 0.1 AND fare_amount > 0
          AND tpep_pickup_datetime < tpep_dropoff_datetime
    ) WHERE rn = 1
),
hourly_demand_rows AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
           PULocationID AS pickup_zone, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers
    FROM demand_clean GROUP BY ALL
),
events AS (
    SELECT DISTINCT ON (id) * FROM pipeline_events
),
parsed_events AS (
    SELECT id, "timestamp", event_type, level, origin.pipeline_id AS pipeline_id,
           origin.pipeline_name AS pipeline_name, origin.update_id AS update_id, origin.flow_name AS flow_name,
           coalesce(json_extract_string(d, '$.update_progress.state'),
                    json_extract_string(d, '$.flow_progress.status')) AS state,
           CAST(json_extract(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS num_output_rows,
           CAST(json_extract(d, '$.flow_progress.data_quality.dropped_records') AS BIGINT) AS dropped_records,
           CAST(json_extract(d, '$.create_update.full_refresh') AS BOOLEAN) AS full_refresh,
           ok AS details_valid,
           json_extract_string(d, '$.create_update.cause') AS cause,
           details
    FROM (SELECT *, CASE WHEN ok THEN details ELSE '{}' END AS d
          FROM (SELECT *, CASE WHEN coalesce(json_valid(details), false) THEN json_type(details) = 'OBJECT' ELSE false END AS ok FROM events))
),
valid_flow_details AS (
    SELECT "timestamp", origin.update_id AS update_id, details FROM events
    WHERE event_type = 'flow_progress' AND coalesce(json_valid(details), false)
)
