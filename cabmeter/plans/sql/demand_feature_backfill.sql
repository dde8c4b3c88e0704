, days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
h AS (SELECT * FROM hourly_demand_rows WHERE date >= DATE '2024-01-01')
SELECT days.as_of, h.pickup_zone, avg(h.trip_count) AS demand_mean, stddev_samp(h.trip_count) AS demand_std,
       max(h.trip_count) FILTER (WHERE h.date >= days.as_of - 7) AS demand_last_7d_max,
       avg(h.trip_count) FILTER (WHERE h.date >= days.as_of - 7) AS demand_last_7d_avg
FROM days JOIN h ON h.date <= days.as_of
GROUP BY days.as_of, h.pickup_zone
