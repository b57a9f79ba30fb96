WITH {{valid_clicks}},
w AS (SELECT time_bucket(INTERVAL '3 seconds', event_time, TIMESTAMP '1970-01-01') AS window_start, channel_id, weight
      FROM valid_clicks)
SELECT window_start, window_start + INTERVAL '3 seconds' AS window_end, channel_id, CAST(sum(weight) AS BIGINT) AS clicks
FROM w GROUP BY window_start, channel_id
