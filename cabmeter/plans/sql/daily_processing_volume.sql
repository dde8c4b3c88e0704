SELECT pipeline_name, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS completed_flows,
       CAST(coalesce(sum(num_output_rows), 0) AS BIGINT) AS output_rows, count(DISTINCT update_id) AS updates
FROM parsed_events WHERE event_type = 'flow_progress' AND state = 'COMPLETED'
GROUP BY ALL
