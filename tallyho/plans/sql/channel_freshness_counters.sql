WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}, {{counter_cells}},
deltas AS (
    SELECT channel_id, period, count_if(is_new) AS new_users, count_if(is_first AND NOT is_new) AS old_users
    FROM periods GROUP BY channel_id, period
),
stored AS (
    SELECT regexp_extract(row_key, '^(.*):([^:]*)$', 1) AS channel_id,
           regexp_extract(row_key, '^(.*):([^:]*)$', 2) AS period,
           sum(CASE WHEN qualifier = 'newCount' THEN coalesce(value, 0) END) AS new_users,
           sum(CASE WHEN qualifier = 'oldCount' THEN coalesce(value, 0) END) AS old_users
    FROM counter_cells
    WHERE counter_table = 'channel' AND qualifier IN ('newCount', 'oldCount') AND contains(row_key, ':')
    GROUP BY row_key
),
merged AS (
    SELECT coalesce(s.channel_id, d.channel_id) AS channel_id, coalesce(s.period, d.period) AS period,
           coalesce(s.new_users, 0) + coalesce(d.new_users, 0) AS new_users,
           coalesce(s.old_users, 0) + coalesce(d.old_users, 0) AS old_users
    FROM stored s FULL JOIN deltas d
      ON s.channel_id IS NOT DISTINCT FROM d.channel_id AND s.period = d.period
)
SELECT channel_id,
       CASE length(period) WHEN 10 THEN 'hour' WHEN 8 THEN 'day' WHEN 6 THEN 'month' END AS grain,
       period, CAST(new_users AS BIGINT) AS new_users, CAST(old_users AS BIGINT) AS old_users
FROM merged
