SELECT * EXCLUDE (ok_distance, ok_fare, ok_passengers, ok_timestamps, ok_category, ok_peak, ok_multi, ok_tip, ok_total)
FROM featured
