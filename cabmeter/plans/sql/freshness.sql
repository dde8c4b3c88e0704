SELECT max(pickup_date) AS latest_date, count(*) AS total_records FROM silver
