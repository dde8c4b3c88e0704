, flagged AS (
    SELECT pickup_date,
           list_filter([CASE WHEN VendorID IS NULL THEN 'missing_vendor' END,
                        CASE WHEN NOT ok_distance THEN 'valid_trip_distance' END,
                        CASE WHEN NOT ok_fare THEN 'valid_fare' END,
                        CASE WHEN NOT ok_passengers THEN 'valid_passenger_count' END,
                        CASE WHEN NOT ok_timestamps THEN 'valid_timestamps' END,
                        CASE WHEN NOT ok_category THEN 'valid_trip_category' END,
                        CASE WHEN NOT ok_peak THEN 'valid_peak_hour_flag' END,
                        CASE WHEN NOT ok_multi THEN 'valid_multi_passenger_flag' END], lambda x: x IS NOT NULL)
               AS checks
    FROM featured_every
),
exploded AS (
    SELECT pickup_date, len(checks) AS n_checks, unnest(checks) AS failed_check FROM flagged WHERE len(checks) > 0
)
SELECT pickup_date, failed_check, count(*) AS removed_rows, count(*) FILTER (WHERE n_checks = 1) AS only_check_rows
FROM exploded GROUP BY pickup_date, failed_check
