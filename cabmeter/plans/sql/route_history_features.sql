, daily AS (
    SELECT PULocationID, DOLocationID, pickup_date, count(*) AS n, sum(fare_amount) AS fs, count(fare_amount) AS fn
    FROM silver WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
),
prior AS (
    SELECT d.PULocationID, d.DOLocationID, d.pickup_date, sum(p.n) AS n, sum(p.fs) AS fs, sum(p.fn) AS fn
    FROM daily d JOIN daily p
      ON p.PULocationID = d.PULocationID AND p.DOLocationID = d.DOLocationID
     AND p.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date - 1
    GROUP BY ALL
)
SELECT s.trip_id, s.pickup_date, s.PULocationID, s.DOLocationID,
       CAST(coalesce(p.n, 0) AS BIGINT) AS route_trips_prior_7d,
       CASE WHEN p.fn > 0 THEN p.fs / p.fn END AS route_avg_fare_prior_7d
FROM silver s LEFT JOIN prior p
  ON p.PULocationID = s.PULocationID AND p.DOLocationID = s.DOLocationID AND p.pickup_date = s.pickup_date
