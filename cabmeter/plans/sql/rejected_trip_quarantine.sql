, tagged AS (
    SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
           RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee, source_file,
           list_filter([CASE WHEN VendorID IS NULL THEN 'missing_vendor' END,
                        CASE WHEN NOT ok_distance THEN 'valid_trip_distance' END,
                        CASE WHEN NOT ok_fare THEN 'valid_fare' END,
                        CASE WHEN NOT ok_passengers THEN 'valid_passenger_count' END,
                        CASE WHEN NOT ok_timestamps THEN 'valid_timestamps' END,
                        CASE WHEN NOT ok_category THEN 'valid_trip_category' END,
                        CASE WHEN NOT ok_peak THEN 'valid_peak_hour_flag' END,
                        CASE WHEN NOT ok_multi THEN 'valid_multi_passenger_flag' END], lambda x: x IS NOT NULL)
               AS failed_rules
    FROM featured_every
)
SELECT * FROM tagged WHERE len(failed_rules) > 0
