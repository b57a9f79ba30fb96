-- Current value of every counter cell: the latest version, trimmed text as an integer (shared).
counter_cells AS (
    SELECT counter_table, row_key, qualifier,
           CASE WHEN trim(arg_max(cell_value, written_at)) = '' THEN 0
                WHEN regexp_full_match(trim(arg_max(cell_value, written_at)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(arg_max(cell_value, written_at)) AS BIGINT) END AS value,
           max(written_at) AS written_at
    FROM stored_counters GROUP BY counter_table, row_key, qualifier
)
