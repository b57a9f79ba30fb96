WITH {{valid_clicks}}
SELECT topic_partition, record_offset, event_time, weight, user_id, channel_id, category_id, product_id,
       country, province, city, network, source, browser, entry_time, leave_time
FROM valid_clicks
