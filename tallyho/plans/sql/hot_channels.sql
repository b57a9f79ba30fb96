WITH {{valid_clicks}}
SELECT channel_id, CAST(sum(weight) AS BIGINT) AS clicks FROM valid_clicks GROUP BY channel_id
