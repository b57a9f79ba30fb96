WITH {{valid_clicks}}, {{profiles}}, {{profile_flags}}, {{counter_cells}},
deltas AS (
    SELECT channel_id, period, count(*) AS region_pv, count_if(is_first) AS region_uv,
           count_if(is_new) AS region_new, count_if(is_first AND NOT is_new) AS region_old
    FROM periods GROUP BY channel_id, period
),
stored AS (
    SELECT regexp_extract(row_key, '^(.*):([^:]*)$', 1) AS channel_id,
           regexp_extract(row_key, '^(.*):([^:]*)$', 2) AS period,
           sum(CASE WHEN qualifier = 'regionPV' THEN coalesce(value, 0) END) AS region_pv,
           sum(CASE WHEN qualifier = 'regionUV' THEN coalesce(value, 0) END) AS region_uv,
           sum(CASE WHEN qualifier = 'regionNewCount' THEN coalesce(value, 0) END) AS region_new,
           sum(CASE WHEN qualifier = 'regionOldCount' THEN coalesce(value, 0) END) AS region_old
    FROM counter_cells
    WHERE counter_table = 'channel' AND contains(row_key, ':')
      AND qualifier IN ('regionPV', 'regionUV', 'regionNewCount', 'regionOldCount')
    GROUP BY row_key
)
SELECT coalesce(s.channel_id, d.channel_id) AS channel_id, coalesce(s.period, d.period) AS period,
       CAST(coalesce(s.region_pv, 0) + coalesce(d.region_pv, 0) AS BIGINT) AS region_pv,
       CAST(coalesce(s.region_uv, 0) + coalesce(d.region_uv, 0) AS BIGINT) AS region_uv,
       CAST(coalesce(s.region_new, 0) + coalesce(d.region_new, 0) AS BIGINT) AS region_new,
       CAST(coalesce(s.region_old, 0) + coalesce(d.region_old, 0) AS BIGINT) AS region_old
FROM stored s FULL JOIN deltas d
  ON s.channel_id IS NOT DISTINCT FROM d.channel_id AND s.period = d.period
