SELECT PULocationID, count(*) AS rows, avg(absolute_error) AS mae,
       sqrt(avg(prediction_error * prediction_error)) AS rmse, avg(prediction_error) AS bias,
       count(*) FILTER (WHERE absolute_error > 10) AS high_error_rows
FROM test_errors GROUP BY PULocationID
