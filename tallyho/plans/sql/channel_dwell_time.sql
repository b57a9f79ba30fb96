WITH {{valid_clicks}},
stays AS (
    SELECT channel_id, event_time,
           CASE WHEN leave_time >= entry_time THEN epoch_ms(leave_time) - epoch_ms(entry_time) END AS stay
    FROM valid_clicks
),
periods AS (
    SELECT *, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period FROM stays
    UNION ALL SELECT *, 'day', strftime(event_time, '%Y%m%d') FROM stays
    UNION ALL SELECT *, 'month', strftime(event_time, '%Y%m') FROM stays
)
SELECT channel_id, grain, period, count(*) AS clicks, count(stay) AS timed_clicks,
       CAST(coalesce(sum(stay), 0) AS BIGINT) AS dwell_ms, CAST(median(stay) AS DOUBLE) AS median_ms
FROM periods GROUP BY channel_id, grain, period
