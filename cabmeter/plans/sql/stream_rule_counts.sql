, counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE NOT ok_distance) AS f1, count(*) FILTER (WHERE NOT ok_fare) AS f2,
           count(*) FILTER (WHERE NOT ok_passengers) AS f3, count(*) FILTER (WHERE NOT ok_timestamps) AS f4,
           count(*) FILTER (WHERE NOT ok_category) AS f5, count(*) FILTER (WHERE NOT ok_peak) AS f6,
           count(*) FILTER (WHERE NOT ok_multi) AS f7, count(*) FILTER (WHERE NOT ok_tip) AS f8,
           count(*) FILTER (WHERE NOT ok_total) AS f9
    FROM featured
)
SELECT 'valid_trip_distance' AS rule, checked AS checked_rows, f1 AS failed_rows FROM counts
UNION ALL SELECT 'valid_fare', checked, f2 FROM counts
UNION ALL SELECT 'valid_passenger_count', checked, f3 FROM counts
UNION ALL SELECT 'valid_timestamps', checked, f4 FROM counts
UNION ALL SELECT 'valid_trip_category', checked, f5 FROM counts
UNION ALL SELECT 'valid_peak_hour_flag', checked, f6 FROM counts
UNION ALL SELECT 'valid_multi_passenger_flag', checked, f7 FROM counts
UNION ALL SELECT 'reasonable_tip', checked, f8 FROM counts
UNION ALL SELECT 'reasonable_total', checked, f9 FROM counts
