SELECT PULocationID, pickup_hour, count(*) AS card_trips,
       count(*) FILTER (WHERE tip_amount > 5) AS high_tip_trips,
       avg(tip_amount) AS avg_tip,
       count(*) FILTER (WHERE tip_amount > 5) / count(*) AS high_tip_share
FROM silver WHERE payment_type = 1
GROUP BY PULocationID, pickup_hour
