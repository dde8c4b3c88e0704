SELECT update_id, flow_name, pipeline_name, "timestamp", num_output_rows AS output_rows, dropped_records,
       CASE WHEN num_output_rows + dropped_records <> 0
            THEN dropped_records / (num_output_rows + dropped_records) END AS drop_share
FROM parsed_events
WHERE state = 'COMPLETED' AND event_type = 'flow_progress' AND dropped_records IS NOT NULL
