WITH {{valid_clicks}}, {{flags}}
SELECT topic_partition, record_offset, user_id, event_time, is_new, is_first_hour, is_first_day, is_first_month
FROM flags
