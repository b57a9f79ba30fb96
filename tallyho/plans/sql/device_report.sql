WITH {{valid_clicks}}, {{flags}}
SELECT strftime(event_time, '%Y%m%d%H%M%S') AS row_key,
       CAST(count(*) AS BIGINT) AS network_count, CAST(count_if(is_new) AS BIGINT) AS network_new,
       CAST(count_if(is_first_hour AND NOT is_new) AS BIGINT) AS network_old,
       CAST(count(*) AS BIGINT) AS browser_count, CAST(count_if(is_new) AS BIGINT) AS browser_new,
       CAST(count_if(is_first_hour AND NOT is_new) AS BIGINT) AS browser_old
FROM flags GROUP BY 1
