WITH {{valid_clicks}}, {{counter_cells}},
stored AS (
    SELECT row_key AS channel_id, coalesce(value, 0) AS clicks FROM counter_cells
    WHERE counter_table = 'channelrealhot' AND qualifier = 'count'
),
deltas AS (SELECT channel_id, sum(weight) AS clicks FROM valid_clicks GROUP BY channel_id)
SELECT coalesce(s.channel_id, d.channel_id) AS channel_id,
       CAST(coalesce(s.clicks, 0) + coalesce(d.clicks, 0) AS BIGINT) AS clicks
FROM stored s FULL JOIN deltas d ON s.channel_id IS NOT DISTINCT FROM d.channel_id
