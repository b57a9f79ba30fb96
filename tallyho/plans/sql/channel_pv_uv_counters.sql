WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}, {{counter_cells}},
deltas AS (
    SELECT channel_id, period, sum(weight) AS pv, count_if(is_first) AS uv
    FROM periods GROUP BY channel_id, period
),
stored AS (
    SELECT regexp_extract(row_key, '^(.*):([^:]*)$', 1) AS channel_id,
           regexp_extract(row_key, '^(.*):([^:]*)$', 2) AS period,
           sum(CASE WHEN qualifier = 'pv' THEN coalesce(value, 0) END) AS pv,
           sum(CASE WHEN qualifier = 'uv' THEN coalesce(value, 0) END) AS uv
    FROM counter_cells
    WHERE counter_table = 'channel' AND qualifier IN ('pv', 'uv') AND contains(row_key, ':')
    GROUP BY row_key
),
merged AS (
    SELECT coalesce(s.channel_id, d.channel_id) AS channel_id, coalesce(s.period, d.period) AS period,
           coalesce(s.pv, 0) + coalesce(d.pv, 0) AS pv, coalesce(s.uv, 0) + coalesce(d.uv, 0) AS uv
    FROM stored s FULL JOIN deltas d
      ON s.channel_id IS NOT DISTINCT FROM d.channel_id AND s.period = d.period
)
SELECT channel_id,
       CASE length(period) WHEN 10 THEN 'hour' WHEN 8 THEN 'day' WHEN 6 THEN 'month' END AS grain,
       period, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv
FROM merged
