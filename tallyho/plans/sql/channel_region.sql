WITH {{valid_clicks}}, {{flags}}
SELECT channel_id, country, province, city, grain, period, CAST(count(*) AS BIGINT) AS pv,
       CAST(count_if(is_first) AS BIGINT) AS uv, CAST(count_if(is_new) AS BIGINT) AS new_users,
       CAST(count_if(is_first AND NOT is_new) AS BIGINT) AS old_users
FROM periods GROUP BY channel_id, country, province, city, grain, period
