WITH {{valid_clicks}}
SELECT topic_partition, record_offset, env_reason IS NULL AS envelope_ok, weight, event_time, message
FROM _decoded
