WITH {{valid_clicks}},
daily AS (
    SELECT strftime(event_time, '%Y%m%d') AS day, channel_id, CAST(sum(weight) AS BIGINT) AS clicks
    FROM valid_clicks GROUP BY 1, 2
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, channel_id) AS INTEGER) AS rank,
           channel_id, clicks
    FROM daily
)
SELECT * FROM ranked WHERE rank <= 10
