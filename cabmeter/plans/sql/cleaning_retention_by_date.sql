SELECT pickup_date, count(*) AS bronze_rows,
       count(*) FILTER (WHERE VendorID IS NOT NULL AND ok_distance AND ok_fare AND ok_passengers AND ok_timestamps
                        AND ok_category AND ok_peak AND ok_multi) AS silver_rows,
       count(*) FILTER (WHERE VendorID IS NOT NULL AND ok_distance AND ok_fare AND ok_passengers AND ok_timestamps
                        AND ok_category AND ok_peak AND ok_multi) / count(*) AS retention
FROM featured_every GROUP BY pickup_date
