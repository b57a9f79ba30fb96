WITH {{valid_clicks}},
updates AS (
    SELECT user_id,
           CAST(epoch_ms(min(event_time)) AS VARCHAR) AS first_click,
           CAST(epoch_ms(max(event_time)) AS VARCHAR) AS last_click
    FROM valid_clicks GROUP BY user_id
)
SELECT coalesce(s.user_id, u.user_id) AS user_id,
       CASE WHEN s.user_id IS NULL THEN u.first_click ELSE s.first_visit_time END AS first_visit_time,
       CASE WHEN u.user_id IS NULL THEN s.last_visit_time ELSE u.last_click END AS last_visit_time
FROM visitor_state s FULL JOIN updates u ON s.user_id = u.user_id
