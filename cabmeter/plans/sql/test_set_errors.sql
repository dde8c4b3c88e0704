SELECT * EXCLUDE (pickup_date, PULocationID) FROM test_errors
