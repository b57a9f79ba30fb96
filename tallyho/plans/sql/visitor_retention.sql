WITH {{valid_clicks}},
days AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM valid_clicks
    WHERE NOT EXISTS (SELECT 1 FROM visitor_state AS s WHERE s.user_id = valid_clicks.user_id
                      AND regexp_full_match(trim(s.first_visit_time), '[+-]?[0-9]+'))
),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM days),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y%m%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS day_offset,
       any_value(cohort_users) AS cohort_users, count(*) AS users
FROM cohorts JOIN sizes USING (cohort) GROUP BY cohort, day
