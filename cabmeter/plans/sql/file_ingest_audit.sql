, tagged AS (
    SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month,
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
    FROM bronze
)
SELECT source_file, count(*) AS row_count, count(DISTINCT trip_id) AS distinct_trip_ids,
       count(*) - count(DISTINCT trip_id) AS repeated_rows, file_month,
       count(*) FILTER (WHERE pickup_month < file_month) AS early_rows,
       count(*) FILTER (WHERE pickup_month > file_month) AS future_rows,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM tagged GROUP BY source_file, file_month
