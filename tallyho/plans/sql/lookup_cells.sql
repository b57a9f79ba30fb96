WITH {{valid_clicks}}
SELECT k.user_id, s.last_visit_time
FROM (SELECT DISTINCT user_id FROM valid_clicks) k LEFT JOIN visitor_state s ON k.user_id = s.user_id
