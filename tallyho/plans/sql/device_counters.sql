WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}, {{counter_cells}},
deltas AS (
    SELECT strftime(event_time, '%Y%m%d%H%M%S') AS row_key,
           count(*) AS n, count_if(is_new) AS n_new, count_if(is_first_hour AND NOT is_new) AS n_old
    FROM flags GROUP BY 1
),
stored AS (
    SELECT row_key,
           sum(CASE WHEN qualifier = 'networkCount' THEN coalesce(value, 0) END) AS network_count,
           sum(CASE WHEN qualifier = 'networkNewCount' THEN coalesce(value, 0) END) AS network_new,
           sum(CASE WHEN qualifier = 'networkOldCount' THEN coalesce(value, 0) END) AS network_old,
           sum(CASE WHEN qualifier = 'userBrowserCount' THEN coalesce(value, 0) END) AS browser_count,
           sum(CASE WHEN qualifier = 'userBrowserNewCount' THEN coalesce(value, 0) END) AS browser_new,
           sum(CASE WHEN qualifier = 'userBrowserOldCount' THEN coalesce(value, 0) END) AS browser_old
    FROM counter_cells
    WHERE counter_table = 'device'
      AND qualifier IN ('networkCount', 'networkNewCount', 'networkOldCount',
                        'userBrowserCount', 'userBrowserNewCount', 'userBrowserOldCount')
    GROUP BY row_key
)
SELECT coalesce(s.row_key, d.row_key) AS row_key,
       CAST(coalesce(s.network_count, 0) + coalesce(d.n, 0) AS BIGINT) AS network_count,
       CAST(coalesce(s.network_new, 0) + coalesce(d.n_new, 0) AS BIGINT) AS network_new,
       CAST(coalesce(s.network_old, 0) + coalesce(d.n_old, 0) AS BIGINT) AS network_old,
       CAST(coalesce(s.browser_count, 0) + coalesce(d.n, 0) AS BIGINT) AS browser_count,
       CAST(coalesce(s.browser_new, 0) + coalesce(d.n_new, 0) AS BIGINT) AS browser_new,
       CAST(coalesce(s.browser_old, 0) + coalesce(d.n_old, 0) AS BIGINT) AS browser_old
FROM stored s FULL JOIN deltas d ON s.row_key = d.row_key
