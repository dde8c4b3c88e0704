, created AS (
    SELECT update_id, arg_max(pipeline_name, "timestamp") AS pipeline_name, arg_max(full_refresh, "timestamp") AS full_refresh,
           min("timestamp") AS started_at
    FROM parsed_events WHERE event_type = 'create_update' GROUP BY update_id
),
final AS (
    SELECT update_id, arg_max(state, "timestamp") AS final_state, max("timestamp") AS ended_at
    FROM parsed_events
    WHERE event_type = 'update_progress' AND state IN ('COMPLETED', 'FAILED', 'CANCELED')
    GROUP BY update_id
)
SELECT c.update_id, c.pipeline_name, c.full_refresh, c.started_at, f.final_state, f.ended_at,
       (epoch_us(f.ended_at) - epoch_us(c.started_at)) / 1e6 AS duration_s,
       f.final_state IS NULL OR coalesce((epoch_us(f.ended_at) - epoch_us(c.started_at)) / 1e6 > 3600, false) AS timed_out
FROM created c LEFT JOIN final f USING (update_id)
