WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}
SELECT browser, grain, period, CAST(count(*) AS BIGINT) AS visits, CAST(count_if(is_new) AS BIGINT) AS new_users,
       CAST(count_if(is_first AND NOT is_new) AS BIGINT) AS old_users
FROM periods GROUP BY browser, grain, period
