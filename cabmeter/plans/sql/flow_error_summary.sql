SELECT origin.pipeline_name AS pipeline_name, origin.flow_name AS flow_name,
       regexp_replace(regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g'), '^\s+|\s+$', '', 'g') AS error_kind,
       count(*) AS failures, count(DISTINCT origin.update_id) AS updates,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM events WHERE error IS NOT NULL
GROUP BY ALL
