-- Site-scope visit flags from the previous click of the same user (shared).
flagged AS (
    SELECT *,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, topic_partition, record_offset) AS prev_time
    FROM valid_clicks
),
flags AS (
    SELECT *,
           prev_time IS NULL AS is_new,
           prev_time IS NULL OR date_trunc('hour', event_time) > date_trunc('hour', prev_time) AS is_first_hour,
           prev_time IS NULL OR date_trunc('day', event_time) > date_trunc('day', prev_time) AS is_first_day,
           prev_time IS NULL OR date_trunc('month', event_time) > date_trunc('month', prev_time) AS is_first_month
    FROM flagged
),
periods AS (
    SELECT *, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period, is_first_hour AS is_first FROM flags
    UNION ALL
    SELECT *, 'day', strftime(event_time, '%Y%m%d'), is_first_day FROM flags
    UNION ALL
    SELECT *, 'month', strftime(event_time, '%Y%m'), is_first_month FROM flags
)
