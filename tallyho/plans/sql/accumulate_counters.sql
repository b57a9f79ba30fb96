WITH {{valid_clicks}}, {{counter_cells}},
deltas AS (
    SELECT 'channelrealhot' AS counter_table, channel_id AS row_key, 'count' AS qualifier, sum(weight) AS value
    FROM valid_clicks GROUP BY channel_id
)
SELECT coalesce(b.counter_table, d.counter_table) AS counter_table,
       coalesce(b.row_key, d.row_key) AS row_key,
       coalesce(b.qualifier, d.qualifier) AS qualifier,
       CAST(coalesce(b.value, 0) + coalesce(d.value, 0) AS BIGINT) AS value
FROM counter_cells b FULL JOIN deltas d
  ON b.counter_table = d.counter_table AND b.row_key IS NOT DISTINCT FROM d.row_key
 AND b.qualifier = d.qualifier
