SELECT time_of_day, trip_category, count(*) AS rows, avg(absolute_error) AS mae,
       sqrt(avg(prediction_error * prediction_error)) AS rmse, avg(prediction_error) AS bias,
       avg(CAST(high_error_flag AS DOUBLE)) AS high_error_share, avg(error_percentage) AS mean_error_percentage
FROM test_errors GROUP BY time_of_day, trip_category
