WITH {{valid_clicks}}, {{flags}}
SELECT channel_id || ':' || period AS row_key, channel_id, grain, period,
       CAST(sum(weight) AS BIGINT) AS pv, CAST(count_if(is_first) AS BIGINT) AS uv,
       CAST(count_if(is_new) AS BIGINT) AS new_users, CAST(count_if(is_first AND NOT is_new) AS BIGINT) AS old_users,
       CAST(count(*) AS BIGINT) AS region_pv, CAST(count_if(is_first) AS BIGINT) AS region_uv,
       CAST(count_if(is_new) AS BIGINT) AS region_new, CAST(count_if(is_first AND NOT is_new) AS BIGINT) AS region_old
FROM periods GROUP BY channel_id, grain, period
