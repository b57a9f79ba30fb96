WITH {{valid_clicks}},
_periods AS (
    SELECT *, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period FROM valid_clicks
    UNION ALL SELECT *, 'day', strftime(event_time, '%Y%m%d') FROM valid_clicks
    UNION ALL SELECT *, 'month', strftime(event_time, '%Y%m') FROM valid_clicks
)
SELECT 'site' AS level, NULL AS country, NULL AS province, NULL AS city, grain, period,
       count(*) AS pv, count(DISTINCT user_id) AS visitors
FROM _periods GROUP BY grain, period
UNION ALL
SELECT 'country', country, NULL, NULL, grain, period, count(*), count(DISTINCT user_id)
FROM _periods GROUP BY country, grain, period
UNION ALL
SELECT 'province', country, province, NULL, grain, period, count(*), count(DISTINCT user_id)
FROM _periods GROUP BY country, province, grain, period
UNION ALL
SELECT 'city', country, province, city, grain, period, count(*), count(DISTINCT user_id)
FROM _periods GROUP BY country, province, city, grain, period
