WITH {{counter_cells}}
SELECT counter_table, row_key, qualifier, value, written_at FROM counter_cells
