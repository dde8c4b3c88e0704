, runs AS (
    SELECT update_id, flow_name, any_value(pipeline_name) AS pipeline_name,
           min("timestamp") FILTER (WHERE state = 'STARTING') AS started,
           min("timestamp") FILTER (WHERE state = 'COMPLETED') AS completed
    FROM parsed_events WHERE event_type = 'flow_progress' GROUP BY update_id, flow_name
)
SELECT pipeline_name, flow_name, count(*) AS completed_runs,
       avg((epoch_us(completed) - epoch_us(started)) / 1e6) AS avg_seconds,
       quantile_cont((epoch_us(completed) - epoch_us(started)) / 1e6, 0.5) AS p50_seconds,
       max((epoch_us(completed) - epoch_us(started)) / 1e6) AS max_seconds
FROM runs WHERE started IS NOT NULL AND completed IS NOT NULL
GROUP BY pipeline_name, flow_name
