"""Change-data capture: decoding change lines and replaying them into replicas.

A change line is ``file#CS#offset#CS#db#CS#table#CS#op#CS#[[name, value, flag], ...]N``
where ``N`` is the capture batch number, glued to the closing bracket or given as a
seventh field. Values are not escaped, so a cell is matched as ``[name, value, flag]``
whose name runs to the first ``", "``, whose flag is the final ``true``/``false`` and
whose value is everything between; the parse is accepted only if the cells rebuild
the list exactly.

Replay follows the log, not arrival: per replica row, everything up to and including
its last DELETE is discarded, and each cell keeps the value of the latest remaining
change that wrote it. Both are maxima over a log position, so replay is a pair of
aggregations (partial on the map side, safe for a hot row) and one join, and
applying the log in any number of batches gives the same result as applying it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import integer_or_null

POSITION = ["topic_partition", "record_offset"]
SEPARATOR = "#CS#"
OPS = ["INSERT", "UPDATE", "DELETE"]
CART_TABLE = "shopCartAnalysis"
# Positions of addTime, userid, commodityId and merchantId in a cart row image.
CART_KEY_POSITIONS = [4, 0, 1, 5]

CELL_LIST = r"(?s)\A\[(.*)\]([0-9]*)\z"
CELL = r"(?s)\[(.*?), (.*?), (true|false)\](?=, \[|\z)"
CELL_TYPE = "array<struct<name: string, value: string, updated: boolean>>"

# Reject reasons, in the order they are tested.
REASONS = ["too_few_fields", "bad_offset", "bad_op", "bad_cells"]

CHANGE_COLUMNS = ["topic_partition", "record_offset", "log_file", "log_offset", "db_name",
                  "table_name", "op", "columns", "batch_no"]


def _materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Evaluate costly expressions once per row (see ``clicks._parse_once``)."""
    structs = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(structs)))


def cell_text(cells: Column) -> Column:
    """The ``[[name, value, flag], ...]`` text of a cell array."""
    parts = F.transform(cells, lambda c: F.concat(
        F.lit("["), F.coalesce(c["name"], F.lit("")), F.lit(", "),
        F.coalesce(c["value"], F.lit("")), F.lit(", "),
        F.when(F.coalesce(c["updated"], F.lit(False)), F.lit("true")).otherwise(F.lit("false")),
        F.lit("]")))
    return F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))


def decode_change_records(records: DataFrame) -> DataFrame:
    """Decode every change record (duplicates included); ``reason`` null when valid.

    Keeps ``record_ts`` for ordering changes that share a log position.
    """
    fields = F.split(F.col("line"), SEPARATOR)
    staged = _materialize(records, _fields=fields)
    f = F.col("_fields")
    cell_field = F.get(f, 5)
    inner = F.regexp_extract(cell_field, CELL_LIST, 1)
    glued = F.regexp_extract(cell_field, CELL_LIST, 2)
    listed = F.coalesce(cell_field.rlike(CELL_LIST), F.lit(False))
    parsed = _materialize(staged, _cells=F.when(listed, _zip_cells(inner)),
                          _listed=listed, _glued=glued)
    cells = F.col("_cells")
    offset = integer_or_null(F.get(f, 1), "bigint")
    op = F.get(f, 4)
    rebuilt = F.concat(F.lit("["), inner, F.lit("]"))
    reason = (F.when(F.size(f) < 6, F.lit("too_few_fields"))
              .when(offset.isNull(), F.lit("bad_offset"))
              .when(~F.coalesce(op.isin(*OPS), F.lit(False)), F.lit("bad_op"))
              .when(~F.col("_listed") | (cell_text(cells) != rebuilt), F.lit("bad_cells")))
    batch = F.when(F.col("_glued") != "", F.col("_glued")).otherwise(F.get(f, 6))
    return parsed.select(
        *records.columns,
        reason.alias("reason"),
        F.get(f, 0).alias("log_file"),
        offset.alias("log_offset"),
        F.get(f, 2).alias("db_name"),
        F.get(f, 3).alias("table_name"),
        op.alias("op"),
        cells.alias("columns"),
        integer_or_null(batch, "int").alias("batch_no"))


def _zip_cells(inner: Column) -> Column:
    names = F.regexp_extract_all(inner, F.lit(CELL), 1)
    values = F.regexp_extract_all(inner, F.lit(CELL), 2)
    flags = F.regexp_extract_all(inner, F.lit(CELL), 3)
    zipped = F.arrays_zip(names.alias("n"), values.alias("v"), flags.alias("f"))
    return F.transform(zipped, lambda z: F.struct(
        z["n"].alias("name"), z["v"].alias("value"), (z["f"] == F.lit("true")).alias("updated")))


def decode_changes(records: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per distinct record that decodes; see the module docstring."""
    cols = CHANGE_COLUMNS + (["record_ts"] if keep_arrival else [])
    return (decode_change_records(records).filter(F.col("reason").isNull())
            .select(*cols).dropDuplicates(POSITION))


def change_rejects(records: DataFrame, payload: str = "line") -> DataFrame:
    """Every distinct record that does not decode, with the first reason, line unchanged."""
    return (decode_change_records(records).filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason", payload).dropDuplicates(POSITION))


def last_value(columns: Column, name: str) -> Column:
    """The trimmed value of the last cell with this name, or null."""
    named = F.filter(columns, lambda c: c["name"] == name)
    return F.trim(F.get(F.reverse(named), 0)["value"])


def last_cells(cells: Column) -> Column:
    """The cells without those whose name comes again later in the list."""
    return F.filter(cells, lambda c, i: ~F.exists(
        F.slice(cells, i + 2, F.greatest(F.size(cells), F.lit(1))),
        lambda d: d["name"] == c["name"]))


def written(columns: Column, op: Column) -> Column:
    """The cells a change writes: all on INSERT, flagged ones on UPDATE, none otherwise."""
    return F.filter(columns, lambda c: (op == F.lit("INSERT"))
                    | ((op == F.lit("UPDATE")) & F.coalesce(c["updated"], F.lit(False))))


def change_cells(changes: DataFrame) -> DataFrame:
    """One row per cell, with its 0-based position in the list."""
    return changes.select(*POSITION, F.posexplode("columns").alias("position", "cell")).select(
        *POSITION, F.col("position").cast("int").alias("position"),
        F.col("cell.name").alias("name"), F.col("cell.value").alias("value"),
        F.col("cell.updated").alias("updated"))


def written_columns(changes: DataFrame) -> DataFrame:
    """One row per written cell (positions are those in the full list)."""
    indexed = F.transform("columns", lambda c, i: F.struct(i.alias("position"), c.alias("cell")))
    kept = F.filter(indexed, lambda e: (F.col("op") == "INSERT")
                    | ((F.col("op") == "UPDATE") & F.coalesce(e["cell"]["updated"], F.lit(False))))
    return changes.select(*POSITION, F.inline(kept)).select(
        *POSITION, F.col("position").cast("int").alias("position"),
        F.col("cell.name").alias("name"), F.col("cell.value").alias("value"))


def drop_noop_changes(changes: DataFrame) -> DataFrame:
    """Deletes and the changes that write at least one cell, with the written count."""
    count = F.when(F.col("op") == "DELETE", F.lit(0)) \
        .otherwise(F.size(written(F.col("columns"), F.col("op"))))
    return (changes.withColumn("written", count.cast("int"))
            .filter((F.col("op") == "DELETE") | (F.col("written") > 0)))


def _trimmed_value(columns: Column, index: int) -> Column:
    return F.coalesce(F.trim(F.get(columns, index)["value"]), F.lit(""))


def row_key(db: Column, table: Column, columns: Column,
            composite: dict[str, list[int]] | None = None) -> Column:
    """Replica row key: ``db_table:firstValue``, or a composite key for some tables.

    ``composite`` maps a table name to the column positions whose trimmed values,
    joined by ``:``, form its key; by default the cart table's four-part key.
    """
    composite = {CART_TABLE: CART_KEY_POSITIONS} if composite is None else composite
    key = F.concat(F.coalesce(db, F.lit("")), F.lit("_"), F.coalesce(table, F.lit("")),
                   F.lit(":"), _trimmed_value(columns, 0))
    for name, positions in composite.items():
        parts = F.concat_ws(":", *[_trimmed_value(columns, i) for i in positions])
        key = F.when(table == F.lit(name), parts).otherwise(key)
    return key


def legacy_cart_key(columns: Column) -> Column:
    """The legacy cart key: the same four values with no separator."""
    return F.concat(*[_trimmed_value(columns, i) for i in CART_KEY_POSITIONS])


def with_row_keys(changes: DataFrame,
                  composite: dict[str, list[int]] | None = None) -> DataFrame:
    return changes.withColumn("row_key", row_key(F.col("db_name"), F.col("table_name"),
                                                 F.col("columns"), composite))


def route_changes(changes: DataFrame) -> DataFrame:
    """Each effective change as an upsert or delete of its replica row.

    ``cells`` maps each written name to its value; a name written twice keeps the
    value at its last position.
    """
    kept = with_row_keys(drop_noop_changes(changes))
    as_map = F.map_from_entries(F.transform(last_cells(written(F.col("columns"), F.col("op"))),
                                            lambda c: F.struct(c["name"], c["value"])))
    empty = F.create_map().cast("map<string,string>")
    return kept.select(
        *POSITION, F.col("table_name").alias("target"),
        F.when(F.col("op") == "DELETE", F.lit("delete")).otherwise(F.lit("upsert")).alias("action"),
        "row_key",
        F.when(F.col("op") == "DELETE", empty).otherwise(as_map).alias("cells"))


# ---------------------------------------------------------------------------- replay

def log_position(log_file: Column, log_offset: Column, arrived: Column | None = None,
                 part: Column | None = None, seq: Column | None = None,
                 source: int = 1) -> Column:
    """Orderable position of a change: source (0 = stored base), log file, offset as a
    number, then tie-breakers for rows that share an offset."""
    return F.struct(F.lit(source).alias("source"),
                    log_file.cast("string").alias("log_file"),
                    log_offset.cast("bigint").alias("log_offset"),
                    (arrived if arrived is not None else F.lit(None)).cast("timestamp").alias("arrived"),
                    (part if part is not None else F.lit(None)).cast("bigint").alias("part"),
                    (seq if seq is not None else F.lit(None)).cast("bigint").alias("seq"))


def change_events(changes: DataFrame, position: Column) -> tuple[DataFrame, DataFrame]:
    """Split keyed changes into cell writes and deletes for :func:`replay`.

    ``changes`` needs ``table_name, row_key, op, columns``; ``position`` orders them.
    """
    staged = changes.select("table_name", "row_key", "op", "columns", position.alias("pos"))
    cells = F.transform(written(F.col("columns"), F.col("op")),
                        lambda c, i: F.struct(c["name"].alias("column_name"),
                                              c["value"].alias("value"),
                                              i.alias("cell")))
    writes = staged.select("table_name", "row_key", "pos", F.inline(cells)).select(
        "table_name", "row_key", "column_name", "value",
        F.struct(F.col("pos").alias("pos"), F.col("cell").alias("cell")).alias("cell_pos"))
    deletes = staged.filter(F.col("op") == "DELETE").select(
        "table_name", "row_key", F.col("pos").alias("deleted_at"))
    return writes, deletes


def replay(writes: DataFrame, deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Net effect of writes and deletes: surviving cells and each key's last delete.

    Returns ``cells(table_name, row_key, column_name, value, cell_pos)`` and
    ``tombstones(table_name, row_key, deleted_at)``. Both inputs may already contain a
    previous replay's output, which makes incremental application exact.
    """
    keys = ["table_name", "row_key"]
    latest = (writes.groupBy(*keys, "column_name")
              .agg(F.max_by("value", "cell_pos").alias("value"),
                   F.max("cell_pos").alias("cell_pos")))
    tombstones = deletes.groupBy(*keys).agg(F.max("deleted_at").alias("deleted_at"))
    alive = (latest.join(tombstones, keys, "left")
             .filter(F.col("deleted_at").isNull()
                     | (F.col("cell_pos")["pos"] > F.col("deleted_at")))
             .drop("deleted_at"))
    return alive, tombstones


def stored_base(replica_cells: DataFrame) -> DataFrame:
    """Latest stored version of each replica cell as writes older than every change."""
    keys = ["table_name", "row_key", "column_name"]
    base_pos = F.struct(log_position(F.lit(None), F.lit(None), source=0).alias("pos"),
                        F.lit(-1).alias("cell"))
    return (replica_cells.groupBy(*keys)
            .agg(F.max_by("cell_value", "written_at").alias("value"))
            .select(*keys, "value", base_pos.alias("cell_pos")))


def last_changes(changes: DataFrame, position: Column) -> DataFrame:
    """The last change of each key in log order: ``table_name, row_key, op, pos``."""
    return (changes.select("table_name", "row_key", "op", position.alias("pos"))
            .groupBy("table_name", "row_key")
            .agg(F.max_by("op", "pos").alias("op"), F.max("pos").alias("pos")))


def typed_rows(cells: DataFrame, spec: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Pivot replica cells into one typed row per row key.

    ``spec`` maps an output column to ``(cell name, type)``; values are trimmed before
    casting and a failed cast gives null. A ``None`` type keeps the text as stored.
    """
    aggs = []
    for out, (name, _) in spec.items():
        aggs.append(F.max(F.when(F.col("column_name") == name, F.col("value"))).alias(out))
    pivoted = cells.groupBy("row_key").agg(*aggs)
    cols = ["row_key"]
    for out, (_, type_name) in spec.items():
        if type_name is None:
            cols.append(F.col(out))
        elif type_name == "timestamp":
            cols.append(F.try_to_timestamp(F.trim(F.col(out)),
                                           F.lit("yyyy-MM-dd HH:mm:ss")).alias(out))
        else:
            cols.append(F.trim(F.col(out)).try_cast(type_name).alias(out))
    return pivoted.select(*cols)
