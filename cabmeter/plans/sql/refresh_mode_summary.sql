, created AS (
    SELECT update_id, arg_max(pipeline_name, "timestamp") AS pipeline_name,
           arg_max(full_refresh, "timestamp") AS full_refresh, arg_max(cause, "timestamp") AS cause,
           min("timestamp") AS started_at
    FROM parsed_events WHERE event_type = 'create_update' GROUP BY update_id
),
final AS (
    SELECT update_id, arg_max(state, "timestamp") AS final_state, max("timestamp") AS ended_at
    FROM parsed_events
    WHERE event_type = 'update_progress' AND state IN ('COMPLETED', 'FAILED', 'CANCELED')
    GROUP BY update_id
),
outcomes AS (
    SELECT c.*, f.final_state, (epoch_us(f.ended_at) - epoch_us(c.started_at)) / 1e6 AS duration_s
    FROM created c LEFT JOIN final f USING (update_id)
)
SELECT pipeline_name, cause, full_refresh, count(*) AS updates,
       count(*) FILTER (WHERE final_state = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE final_state = 'FAILED') AS failed,
       count(*) FILTER (WHERE final_state = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE final_state IS NULL) AS unfinished,
       count(*) FILTER (WHERE final_state IS NULL OR coalesce(duration_s > 3600, false)) AS timed_out,
       avg(duration_s) AS avg_duration_s
FROM outcomes GROUP BY ALL
