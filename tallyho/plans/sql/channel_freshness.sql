WITH {{valid_clicks}}, {{flags}}
SELECT channel_id, grain, period, CAST(count_if(is_new) AS BIGINT) AS new_users,
       CAST(count_if(is_first AND NOT is_new) AS BIGINT) AS old_users
FROM periods GROUP BY channel_id, grain, period
