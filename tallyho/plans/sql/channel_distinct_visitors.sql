WITH {{valid_clicks}},
p AS (
    SELECT c.user_id, c.channel_id, c.event_time,
           unnest([{'grain': 'hour', 'period': strftime(c.event_time, '%Y%m%d%H')},
                   {'grain': 'day', 'period': strftime(c.event_time, '%Y%m%d')},
                   {'grain': 'month', 'period': strftime(c.event_time, '%Y%m')}], recursive := true)
    FROM valid_clicks c
),
firstpos AS (
    SELECT user_id, channel_id, min((event_time, topic_partition, record_offset)) AS pos
    FROM valid_clicks GROUP BY 1, 2
),
newclicks AS (
    SELECT f.user_id, f.channel_id, c.event_time
    FROM firstpos f JOIN valid_clicks c
      ON c.user_id = f.user_id AND c.channel_id = f.channel_id
     AND c.event_time = f.pos[1] AND c.topic_partition = f.pos[2] AND c.record_offset = f.pos[3]
),
newp AS (
    SELECT channel_id, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period FROM newclicks
    UNION ALL SELECT channel_id, 'day', strftime(event_time, '%Y%m%d') FROM newclicks
    UNION ALL SELECT channel_id, 'month', strftime(event_time, '%Y%m') FROM newclicks
),
newcounts AS (SELECT channel_id, grain, period, count(*) AS n FROM newp GROUP BY ALL)
SELECT p.channel_id, p.grain, p.period, CAST(count(DISTINCT p.user_id) AS BIGINT) AS uv,
       CAST(coalesce(any_value(n.n), 0) AS BIGINT) AS new_users
FROM p LEFT JOIN newcounts n USING (channel_id, grain, period)
GROUP BY p.channel_id, p.grain, p.period
