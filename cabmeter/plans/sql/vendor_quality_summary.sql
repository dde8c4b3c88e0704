SELECT VendorID, count(*) AS bronze_rows,
       count(*) FILTER (WHERE VendorID IS NOT NULL AND ok_distance AND ok_fare AND ok_passengers AND ok_timestamps
                        AND ok_category AND ok_peak AND ok_multi) AS silver_rows,
       count(*) FILTER (WHERE NOT ok_distance) AS bad_distance, count(*) FILTER (WHERE NOT ok_fare) AS bad_fare,
       count(*) FILTER (WHERE NOT ok_passengers) AS bad_passengers,
       count(*) FILTER (WHERE NOT ok_timestamps) AS bad_timestamps,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS store_forward_rows
FROM featured_every GROUP BY VendorID
