SELECT pickup_date, count(*) AS new_rows FROM silver
WHERE source_file = (SELECT max(source_file) FROM bronze)
GROUP BY pickup_date
