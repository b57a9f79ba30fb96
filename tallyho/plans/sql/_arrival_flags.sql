-- Visit flags in arrival order: the previous visit is the latest event time among the user's
-- earlier arrivals and the stored profile (shared).
flagged AS (
    SELECT c.*,
           greatest(max(c.event_time) OVER (PARTITION BY c.user_id
                                             ORDER BY c.record_ts, c.topic_partition, c.record_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    p.stored_last) AS prev_time
    FROM valid_clicks c LEFT JOIN profiles p ON c.user_id = p.user_id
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
