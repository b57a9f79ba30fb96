WITH {{valid_clicks}}
SELECT time_bucket(INTERVAL '1 second', event_time, TIMESTAMP '1970-01-01') AS window_start, network,
       CAST(count(*) AS BIGINT) AS visits
FROM valid_clicks GROUP BY 1, 2
