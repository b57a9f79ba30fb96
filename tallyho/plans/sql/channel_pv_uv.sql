WITH {{valid_clicks}}, {{flags}}
SELECT channel_id, grain, period, CAST(sum(weight) AS BIGINT) AS pv, CAST(count_if(is_first) AS BIGINT) AS uv
FROM periods GROUP BY channel_id, grain, period
