, long_form AS (
    SELECT pickup_date, 'valid_trip_distance' AS rule, ok_distance AS ok FROM featured
    UNION ALL SELECT pickup_date, 'valid_fare', ok_fare FROM featured
    UNION ALL SELECT pickup_date, 'valid_passenger_count', ok_passengers FROM featured
    UNION ALL SELECT pickup_date, 'valid_timestamps', ok_timestamps FROM featured
    UNION ALL SELECT pickup_date, 'valid_trip_category', ok_category FROM featured
    UNION ALL SELECT pickup_date, 'valid_peak_hour_flag', ok_peak FROM featured
    UNION ALL SELECT pickup_date, 'valid_multi_passenger_flag', ok_multi FROM featured
    UNION ALL SELECT pickup_date, 'reasonable_tip', ok_tip FROM featured
    UNION ALL SELECT pickup_date, 'reasonable_total', ok_total FROM featured
)
SELECT pickup_date, rule, count(*) AS checked_rows, count(*) FILTER (WHERE NOT ok) AS failed_rows
FROM long_form GROUP BY pickup_date, rule
