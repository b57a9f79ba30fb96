WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}
SELECT topic_partition, record_offset, user_id, is_new, is_first_hour, is_first_day, is_first_month
FROM flags
