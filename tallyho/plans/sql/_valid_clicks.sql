-- Valid, distinct clicks decoded from click_lines (shared by the click oracles).
_records AS (
    SELECT DISTINCT ON (topic_partition, record_offset) topic_partition, record_offset, record_ts, line
    FROM click_lines
),
_valid AS (
    SELECT *, coalesce(json_valid(line), false) AS _valid FROM _records
),
_env AS (
    SELECT *,
           CASE WHEN _valid THEN json_extract_string(line, '$.count') END AS _count,
           CASE WHEN _valid THEN json_extract_string(line, '$.timeStamp') END AS _stamp,
           CASE WHEN _valid THEN json_extract_string(line, '$.message') END AS _message,
           CASE WHEN _valid THEN json_type(line) = 'OBJECT' ELSE false END AS _is_object
    FROM _valid
),
_env_checked AS (
    SELECT *,
           CASE WHEN line IS NULL OR trim(line) = '' THEN 'empty'
                WHEN NOT _is_object THEN 'bad_json'
                WHEN _count IS NULL OR _stamp IS NULL OR _message IS NULL THEN 'missing_envelope_field'
                WHEN NOT regexp_full_match(_count, '[+-]?[0-9]+') OR TRY_CAST(_count AS INTEGER) IS NULL THEN 'bad_count'
                WHEN NOT regexp_full_match(_stamp, '[+-]?[0-9]+') OR TRY_CAST(_stamp AS BIGINT) IS NULL THEN 'bad_timestamp'
           END AS env_reason
    FROM _env
),
_msg AS (
    SELECT *, CASE WHEN env_reason IS NULL AND coalesce(json_valid(_message), false)
                   THEN _message END AS _m
    FROM _env_checked
),
_decoded AS (
    SELECT topic_partition, record_offset, record_ts, line, env_reason,
           CASE WHEN env_reason IS NULL THEN TRY_CAST(_count AS INTEGER) END AS weight,
           CASE WHEN env_reason IS NULL THEN epoch_ms(TRY_CAST(_stamp AS BIGINT)) END AS event_time,
           CASE WHEN env_reason IS NULL THEN _message END AS message,
           coalesce(json_type(_m) = 'OBJECT', false) AS _msg_object,
           json_extract_string(_m, '$.browserType') AS browser,
           json_extract_string(_m, '$.categoryID') AS category_id,
           json_extract_string(_m, '$.channelID') AS channel_id,
           json_extract_string(_m, '$.city') AS city,
           json_extract_string(_m, '$.country') AS country,
           json_extract_string(_m, '$.entryTime') AS _entry,
           json_extract_string(_m, '$.leaveTime') AS _leave,
           json_extract_string(_m, '$.network') AS network,
           json_extract_string(_m, '$.produceID') AS product_id,
           json_extract_string(_m, '$.province') AS province,
           json_extract_string(_m, '$.source') AS source,
           json_extract_string(_m, '$.userID') AS user_id
    FROM _msg
),
_classified AS (
    SELECT *,
           coalesce(env_reason,
                    CASE WHEN NOT _msg_object THEN 'bad_message'
                         WHEN browser IS NULL OR category_id IS NULL OR channel_id IS NULL OR city IS NULL
                              OR country IS NULL OR _entry IS NULL OR _leave IS NULL OR network IS NULL
                              OR product_id IS NULL OR province IS NULL OR source IS NULL OR user_id IS NULL
                         THEN 'missing_click_field' END) AS reason,
           CASE WHEN regexp_full_match(_entry, '[+-]?[0-9]+') THEN epoch_ms(TRY_CAST(_entry AS BIGINT)) END AS entry_time,
           CASE WHEN regexp_full_match(_leave, '[+-]?[0-9]+') THEN epoch_ms(TRY_CAST(_leave AS BIGINT)) END AS leave_time
    FROM _decoded
),
valid_clicks AS (
    SELECT topic_partition, record_offset, record_ts, event_time, weight, user_id, channel_id, category_id,
           product_id, country, province, city, network, source, browser, entry_time, leave_time
    FROM _classified WHERE reason IS NULL
)
