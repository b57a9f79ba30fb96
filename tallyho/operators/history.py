"""Past states of replicated rows: versions with the time they were valid, and prices as of a change.

One row may hold a third of all changes. Its log is therefore cut at the log files, whose size the database
bounds, and only one value per row and file is carried on (see :mod:`tallyho.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .binlog import LOG_ROW, drop_transaction_markers, first_images
from .changes import (CART_TABLE, OPS, POSITION, change_events, last_cells, last_value, row_key)
from .ordered import neighbour, running_count, running_max

ROW = ["table_name", "row_key"]
PRICE = "decimal(12,2)"


def _named_values(cells: Column) -> Column:
    """Names and values sorted by name, which unlike maps can be compared; cells without a name are left out."""
    named = F.filter(last_cells(cells), lambda c: c["name"].isNotNull())
    return F.array_sort(F.transform(named, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value"))))


def row_changes(entries: DataFrame) -> DataFrame:
    """Each row of the log once, with its images before and after and the row key of either.

    An image that is empty or that the operation does not have is null, and so is its key.
    """
    entries = drop_transaction_markers(entries)
    rows = (entries.filter((F.col("entry_type") == "ROWDATA") & F.col("op").isin(*OPS))
            .select("log_file", "log_offset", "batch_id", "executed_at", "db_name", "table_name", "op",
                    F.posexplode("rows").alias("row_index", "row"))
            .groupBy(*LOG_ROW).agg(F.min(F.struct("batch_id", "executed_at", "db_name", "table_name", "op", "row"))
                                   .alias("first"))
            .select(*LOG_ROW, "first.*"))
    image = lambda cells, *ops: F.when(F.col("op").isin(*ops) & (F.size(cells) > 0), cells)
    key = lambda cells: F.when(cells.isNotNull(), row_key(F.col("db_name"), F.col("table_name"), cells))
    return rows.select("*", image(F.col("row.before"), "UPDATE", "DELETE").alias("before"),
                       image(F.col("row.after"), "INSERT", "UPDATE").alias("after")).select(
        "*", key(F.col("before")).alias("old_key"), key(F.col("after")).alias("new_key"))


def version_steps(entries: DataFrame) -> DataFrame:
    """What opens or closes a version of a row, in the order of ``LOG_ROW`` and ``step``.

    A row whose first image is a before image existed already: its version opens at an unknown time.
    """
    rows = row_changes(entries)
    values = _named_values(F.col("after"))
    ends = F.col("old_key").isNotNull() & ((F.col("op") == "DELETE") | (F.col("old_key") != F.col("new_key")))
    step = lambda number, row, cells: F.struct(F.lit(number).alias("step"), row.alias("row_key"), cells.alias("cells"))
    steps = F.array_compact(F.array(
        F.when(ends, step(1, F.col("old_key"), F.lit(None).cast("array<struct<name: string, value: string>>"))),
        F.when(F.col("new_key").isNotNull(), step(2, F.col("new_key"), values))))
    logged = rows.select("table_name", *LOG_ROW, F.col("executed_at").alias("at"), F.inline(steps))
    known = first_images(entries).where("is_before").select(
        "table_name", F.lit("").alias("log_file"), F.lit(0).cast("long").alias("log_offset"),
        F.lit(0).alias("row_index"), F.lit(None).cast("timestamp").alias("at"), F.lit(0).alias("step"),
        "row_key", _named_values(F.col("columns")).alias("cells"))
    return logged.unionByName(known)


def version_changes(steps: DataFrame) -> DataFrame:
    """The steps without those that show a row as it already was."""
    told = neighbour(steps, ROW, F.col("log_file"), [*LOG_ROW, "step"], ["cells"], "previous")
    same = F.col("cells").isNotNull() & F.col("cells").eqNullSafe(F.col("previous.cells"))
    return told.where(~same).drop("previous")


def row_versions(changes: DataFrame) -> DataFrame:
    """One row per version: ``table_name, row_key, version, valid_from, valid_to, cells``."""
    order, opens = [*LOG_ROW, "step"], F.col("cells").isNotNull()
    numbered = running_count(changes, ROW, F.col("log_file"), order, "version", opens)
    return (neighbour(numbered, ROW, F.col("log_file"), order, ["at"], "next", after=True).where(opens)
            .select(*ROW, F.col("version").cast("int").alias("version"), F.col("at").alias("valid_from"),
                    F.col("next.at").alias("valid_to"), F.map_from_entries("cells").alias("cells")))


def prices_when_added(keyed: DataFrame, position: Column, base: DataFrame) -> DataFrame:
    """For each insert of a cart row, the commodity's price just before it in the log and its price now.

    ``keyed`` holds all changes with row keys and ``base`` the stored cells, as writes before all changes.
    """
    writes, deletes = change_events(keyed.where(F.col("table_name") == "commodity"), position)
    is_price = (F.col("table_name") == "commodity") & (F.col("column_name") == "activityPrice")
    price = F.trim("value").try_cast(PRICE)
    told = lambda rows, place, value: rows.select(
        "row_key", F.coalesce(place["pos"]["log_file"], F.lit("")).alias("log_file"),
        F.coalesce(place["pos"]["log_offset"], F.lit(-1)).alias("log_offset"), F.lit(1).alias("is_price"),
        F.struct(place.alias("place"), value.alias("price")).alias("told"))
    deleted = F.struct(F.col("deleted_at").alias("pos"), F.lit(-1).alias("cell"))
    prices = (told(writes.unionByName(base).where(is_price), F.col("cell_pos"), price)
              .unionByName(told(deletes, deleted, F.lit(None).cast(PRICE))))
    added = (keyed.where((F.col("table_name") == CART_TABLE) & (F.col("op") == "INSERT"))
             .select(*POSITION, "log_file", "log_offset", last_value(F.col("columns"), "userid").alias("user_id"),
                     last_value(F.col("columns"), "commodityId").alias("commodity_id"))
             .withColumns({"row_key": F.concat(F.lit("mall_commodity:"), "commodity_id"), "is_price": F.lit(0)}))
    # An addition comes before prices at its own place in the log, so it does not see them.
    both = added.unionByName(prices, allowMissingColumns=True)
    then = running_max(both, ["row_key"], F.col("log_file"), ["log_file", "log_offset", "is_price"],
                       "told", "then").where("is_price = 0")
    now = prices.groupBy("row_key").agg(F.max("told").alias("now"))
    return then.join(now, "row_key", "left").select(
        *POSITION, "user_id", "commodity_id", F.col("then.price").alias("price_then"),
        F.col("now.price").alias("price_now"))


def in_log_order(records: DataFrame, order: list[str], partitions: int) -> DataFrame:
    """Give topic records ``topic_partition`` and ``record_offset``: a key in one partition, in log order.

    ``records`` holds ``record_key`` and the columns of ``order``, which begins with the log file. Offsets run
    from 0 without gaps.
    """
    part = F.pmod(F.xxhash64("record_key"), F.lit(partitions)).cast("int")
    placed = running_count(records.withColumn("topic_partition", part), ["topic_partition"], F.col(order[0]),
                           order, "place")
    return placed.withColumn("record_offset", F.col("place") - 1).drop("place")
