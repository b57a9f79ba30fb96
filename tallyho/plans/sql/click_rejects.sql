WITH {{valid_clicks}}
SELECT topic_partition, record_offset, reason, line FROM _classified WHERE reason IS NOT NULL
