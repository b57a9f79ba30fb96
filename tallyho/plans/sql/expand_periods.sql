WITH {{valid_clicks}}
SELECT topic_partition, record_offset, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period, user_id, channel_id, weight FROM valid_clicks
UNION ALL
SELECT topic_partition, record_offset, 'day', strftime(event_time, '%Y%m%d'), user_id, channel_id, weight FROM valid_clicks
UNION ALL
SELECT topic_partition, record_offset, 'month', strftime(event_time, '%Y%m'), user_id, channel_id, weight FROM valid_clicks
