SELECT pickup_date, pickup_hour, payment_type, count(*) AS trip_count, sum(total_amount) AS total_revenue,
       avg(tip_amount) AS avg_tip, avg(fare_amount) AS avg_fare
FROM silver GROUP BY pickup_date, pickup_hour, payment_type
