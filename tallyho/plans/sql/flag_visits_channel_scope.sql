WITH {{valid_clicks}},
prev AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id, channel_id
                                    ORDER BY event_time, topic_partition, record_offset) AS prev_time
    FROM valid_clicks
)
SELECT topic_partition, record_offset, user_id, channel_id,
       prev_time IS NULL AS is_new,
       prev_time IS NULL OR date_trunc('hour', event_time) > date_trunc('hour', prev_time) AS is_first_hour,
       prev_time IS NULL OR date_trunc('day', event_time) > date_trunc('day', prev_time) AS is_first_day,
       prev_time IS NULL OR date_trunc('month', event_time) > date_trunc('month', prev_time) AS is_first_month
FROM prev
