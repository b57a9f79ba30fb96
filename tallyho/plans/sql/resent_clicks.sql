WITH {{valid_clicks}},
posts AS (
    SELECT *, row_number() OVER visit AS n, first_value(topic_partition) OVER visit AS first_partition,
           first_value(record_offset) OVER visit AS first_offset, first_value(event_time) OVER visit AS first_time
    FROM _classified WHERE reason IS NULL
    WINDOW visit AS (PARTITION BY browser, category_id, channel_id, city, country, _entry, _leave, network,
                                  product_id, province, source, user_id
                     ORDER BY event_time, topic_partition, record_offset)
)
SELECT topic_partition, record_offset, user_id, channel_id, weight, first_partition, first_offset,
       epoch_ms(event_time) - epoch_ms(first_time) AS delay_ms
FROM posts WHERE n > 1
