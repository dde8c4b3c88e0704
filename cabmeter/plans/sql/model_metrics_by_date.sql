SELECT pickup_date, count(*) AS rows,
       sqrt(avg(prediction_error * prediction_error)) AS rmse, avg(absolute_error) AS mae,
       CASE WHEN stddev_pop(predicted_total_amount) > 0 AND stddev_pop(actual_total_amount) > 0
            THEN covar_pop(predicted_total_amount, actual_total_amount)
                 / (stddev_pop(predicted_total_amount) * stddev_pop(actual_total_amount)) END AS correlation,
       1 - sum(prediction_error * prediction_error)
           / CASE WHEN var_pop(actual_total_amount) * count(*) > 0 THEN var_pop(actual_total_amount) * count(*) END
           AS r_squared
FROM test_errors GROUP BY pickup_date
