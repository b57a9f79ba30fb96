WITH {{valid_clicks}}, {{profiles}},
spans AS (SELECT user_id, min(event_time) AS first_click, max(event_time) AS last_click
          FROM valid_clicks GROUP BY user_id)
SELECT coalesce(p.user_id, s.user_id) AS user_id,
       least(p.stored_first, s.first_click) AS first_visit,
       greatest(p.stored_last, s.last_click) AS last_visit
FROM profiles p FULL JOIN spans s ON p.user_id = s.user_id
