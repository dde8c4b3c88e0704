SELECT id, "timestamp", pipeline_name, update_id, flow_name, state, details
FROM parsed_events WHERE event_type = 'flow_progress'
ORDER BY "timestamp" DESC, id ASC
