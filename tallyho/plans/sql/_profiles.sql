-- Usable stored profiles: first visit a decimal integer; last visit falls back to it (shared).
profiles AS (
    SELECT user_id,
           epoch_ms(TRY_CAST(trim(first_visit_time) AS BIGINT)) AS stored_first,
           epoch_ms(coalesce(
               CASE WHEN regexp_full_match(trim(last_visit_time), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(last_visit_time) AS BIGINT) END,
               TRY_CAST(trim(first_visit_time) AS BIGINT))) AS stored_last
    FROM visitor_state
    WHERE regexp_full_match(trim(first_visit_time), '[+-]?[0-9]+')
      AND TRY_CAST(trim(first_visit_time) AS BIGINT) IS NOT NULL
)
