, sample AS (SELECT * FROM test_errors ORDER BY trip_id LIMIT 1000)
SELECT avg(absolute_error) AS avg_error, max(absolute_error) AS max_error, min(absolute_error) AS min_error,
       quantile_cont(absolute_error, 0.5) AS median_error, quantile_cont(absolute_error, 0.95) AS p95_error
FROM sample
