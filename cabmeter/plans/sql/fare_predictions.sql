SELECT * EXCLUDE (pickup_date, PULocationID) FROM test_errors ORDER BY trip_id LIMIT 1000
