, counts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (WHERE NOT ok_distance) AS f1, count(*) FILTER (WHERE NOT ok_fare) AS f2,
           count(*) FILTER (WHERE NOT ok_passengers) AS f3, count(*) FILTER (WHERE NOT ok_timestamps) AS f4,
           count(*) FILTER (WHERE NOT ok_category) AS f5, count(*) FILTER (WHERE NOT ok_peak) AS f6,
           count(*) FILTER (WHERE NOT ok_multi) AS f7, count(*) FILTER (WHERE NOT ok_tip) AS f8,
           count(*) FILTER (WHERE NOT ok_total) AS f9,
           count(*) FILTER (WHERE NOT (ok_distance AND ok_fare AND ok_passengers AND ok_timestamps
                                       AND ok_category AND ok_peak AND ok_multi)) AS dropped
    FROM featured
),
rules AS (
    SELECT 'valid_trip_distance' AS rule, 'drop' AS action, checked, f1 AS failed, dropped FROM counts
    UNION ALL SELECT 'valid_fare', 'drop', checked, f2, dropped FROM counts
    UNION ALL SELECT 'valid_passenger_count', 'drop', checked, f3, dropped FROM counts
    UNION ALL SELECT 'valid_timestamps', 'drop', checked, f4, dropped FROM counts
    UNION ALL SELECT 'valid_trip_category', 'drop', checked, f5, dropped FROM counts
    UNION ALL SELECT 'valid_peak_hour_flag', 'drop', checked, f6, dropped FROM counts
    UNION ALL SELECT 'valid_multi_passenger_flag', 'drop', checked, f7, dropped FROM counts
    UNION ALL SELECT 'reasonable_tip', 'keep', checked, f8, dropped FROM counts
    UNION ALL SELECT 'reasonable_total', 'keep', checked, f9, dropped FROM counts
)
SELECT rule, action, checked AS checked_rows, failed AS failed_rows,
       CASE WHEN checked > 0 THEN (checked - failed) / checked END AS pass_rate, dropped AS dropped_rows
FROM rules
