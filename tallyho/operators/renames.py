"""Replicas that follow a row when its key changes.

A key's log is cut wherever the row under it ends: by a delete, by moving to another key, or because another
row takes its place. Between two cuts all writes belong to one row. A move links the stretch it ends with the one
it begins under the new key, and following these links by pointer jumping tells where each row ended up, in as
many rounds as the logarithm of the longest chain of moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import VersionedTable
from .binlog import LOG_ROW
from .changes import last_cells, written
from .history import ROW
from .ordered import neighbour, running_count

ORDER = [*LOG_ROW, "step"]
STRETCH = [*ROW, "stretch"]
CELLS = "array<struct<name: string, value: string>>"


def row_steps(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """What happens under each key, in the order of ``ORDER``: a row ends (step 1) or is written to (step 2).

    ``changes`` are those of :func:`history.row_changes`; ``stored`` holds table_name, row_key, column_name and
    value from before them. ``moves_to`` names the new key of a row that moves; a move without a row under the
    old key moves nothing, so there it is null. An update shows that its row exists, even if it writes no cell.
    """
    moves = (F.col("op") == "UPDATE") & (F.col("old_key") != F.col("new_key"))
    cells = F.transform(last_cells(written(F.col("after"), F.col("op"))),
                        lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value")))
    step = lambda number, key, moves_to, values: F.struct(
        F.lit(number).alias("step"), key.alias("row_key"), moves_to.cast("string").alias("moves_to"),
        values.cast(CELLS).alias("cells"))
    nothing = F.lit(None)
    steps = F.array_compact(F.array(
        F.when(moves | ((F.col("op") == "DELETE") & F.col("old_key").isNotNull()),
               step(1, F.col("old_key"), F.when(moves, F.col("new_key")), nothing)),
        F.when(F.col("new_key").isNotNull(), step(2, F.col("new_key"), nothing, cells))))
    before = stored.groupBy(*ROW).agg(
        F.collect_list(F.struct(F.col("column_name").alias("name"), "value")).cast(CELLS).alias("cells")).select(
        "*", F.lit("").alias("log_file"), F.lit(-1).cast("long").alias("log_offset"), F.lit(0).alias("row_index"),
        F.lit(2).alias("step"), nothing.cast("string").alias("moves_to"))
    told = neighbour(changes.select("table_name", *LOG_ROW, F.inline(steps)).unionByName(before),
                     ROW, F.col("log_file"), ORDER, ["step"], "previous")
    return told.withColumn("moves_to", F.when(F.col("previous.step") == 2, F.col("moves_to"))).drop("previous")


def in_stretches(steps: DataFrame) -> DataFrame:
    """The steps and the arrivals of moved rows, numbered by the stretch of the key's log that they lie in.

    A step that ends a row belongs to the stretch that begins with it.
    """
    arrivals = steps.where("moves_to is not null").select(
        "table_name", *LOG_ROW, "step", F.col("moves_to").alias("row_key"), F.lit(True).alias("arrives"))
    both = steps.withColumn("arrives", F.lit(False)).unionByName(arrivals, allowMissingColumns=True)
    return running_count(both, ROW, F.col("log_file"), ORDER, "stretch", F.col("step") == 1)


def last_places(stretches: DataFrame, store: VersionedTable) -> DataFrame:
    """Where the row of each stretch that ends with a move is found after all moves: ``to_key, to_stretch``.

    Each round, written to ``store``, doubles the number of moves that a link spans.
    """
    left = stretches.where("moves_to is not null").select(
        "table_name", *LOG_ROW, "row_key", (F.col("stretch") - 1).alias("stretch"))
    entered = stretches.where("arrives").select(
        "table_name", *LOG_ROW, F.col("row_key").alias("to_key"), F.col("stretch").alias("to_stretch"))
    links = store.write(left.join(entered, ["table_name", *LOG_ROW])
                        .select(*STRETCH, "to_key", "to_stretch", F.lit(True).alias("went_on")), 0)
    number = 0
    while not links.where("went_on").isEmpty():
        number += 1
        onward = links.select("table_name", F.col("row_key").alias("to_key"), F.col("stretch").alias("to_stretch"),
                              F.col("to_key").alias("next_key"), F.col("to_stretch").alias("next_stretch"))
        links = store.write(links.join(onward, ["table_name", "to_key", "to_stretch"], "left").select(
            *STRETCH, F.coalesce("next_key", "to_key").alias("to_key"),
            F.coalesce("next_stretch", "to_stretch").alias("to_stretch"),
            F.col("next_key").isNotNull().alias("went_on")), number)
    return links.drop("went_on")


def surviving_cells(stretches: DataFrame, places: DataFrame) -> DataFrame:
    """The latest value of each cell of the rows that are left: ``table_name, row_key, column_name, value``.

    A row that exists without any cell has one line with a null column_name.
    """
    latest = lambda rows, *keys: rows.groupBy("table_name", *keys, "column_name").agg(
        F.max_by("value", "at").alias("value"), F.max("at").alias("at"))
    writes = stretches.where("step = 2").select(*STRETCH, F.struct(*LOG_ROW).alias("at"), F.inline_outer("cells")) \
        .withColumnRenamed("name", "column_name")
    last = stretches.groupBy(*ROW).agg(F.max("stretch").alias("stretch"))
    placed = latest(writes, "row_key", "stretch").join(places, STRETCH, "left").select(
        "table_name", F.coalesce("to_key", "row_key").alias("row_key"),
        F.coalesce("to_stretch", "stretch").alias("stretch"), "column_name", "value", "at")
    return latest(placed.join(last, STRETCH, "left_semi"), "row_key").drop("at")
