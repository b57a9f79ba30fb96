WITH {{valid_clicks}}, {{flags}}
SELECT grain, period, CAST(sum(weight) AS BIGINT) AS pv, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv, CAST(count_if(is_new) AS BIGINT) AS new_users,
       CAST(count(DISTINCT user_id) - count_if(is_new) AS BIGINT) AS old_users
FROM periods GROUP BY grain, period
