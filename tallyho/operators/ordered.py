"""Running values over an ordered key without sorting a whole key in one task.

A running maximum per key (a topic partition, a user) is a window function, but one
key can hold a large share of all rows. The order is therefore cut into ranges: each
``(key, range)`` window sorts only its own range, a small per-range table carries each
range's maximum forward, and a join on ``(key, range)`` combines the two. No task ever
holds more than one range of one key, and the per-range table has one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, keys: list[str], range_col: Column, order: list[str],
                value: str, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the same keys that come before this
    one in ``order`` (and this row too when ``inclusive``); null when there are none.

    ``range_col`` must be non-decreasing along ``order`` within a key (for example an
    offset divided by a range width, or a time truncated to an hour).
    """
    ranged = df.withColumn("_range", range_col)
    upper = Window.currentRow if inclusive else -1
    within_w = (Window.partitionBy(*keys, "_range").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, upper))
    within = ranged.withColumn("_within", F.max(value).over(within_w))
    # With all columns in the maximum, both uses of the rows share one shuffle of the input.
    rest = [c for c in ranged.columns if c not in [*keys, "_range", value]]
    per_range = (ranged.groupBy(*keys, "_range").agg(F.max(F.struct(value, *rest)).alias("_top"))
                 .select(*keys, "_range", F.col("_top")[value].alias("_range_max")))
    before_w = (Window.partitionBy(*keys).orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = per_range.select(*keys, "_range",
                              F.max("_range_max").over(before_w).alias("_before"))
    return (within.join(before, [*keys, "_range"], "left")
            .withColumn(out, F.greatest(F.col("_within"), F.col("_before")))
            .drop("_range", "_within", "_before"))


def running_count(df: DataFrame, keys: list[str], range_col: Column, order: list[str], out: str,
                  counted: Column | None = None) -> DataFrame:
    """Add ``out``: how many rows of the same keys come up to and with this one in ``order``.

    With ``counted``, only rows for which it is true count. Keys and ranges must not be null.
    """
    ranged = df.withColumn("_range", range_col).withColumn(
        "_counts", F.lit(1) if counted is None else counted.cast("int"))
    upto = (Window.partitionBy(*keys, "_range").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = (ranged.groupBy(*keys, "_range").agg(F.sum("_counts").alias("_size"))
              .select(*keys, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")))
    return (ranged.withColumn("_within", F.sum("_counts").over(upto))
            .join(before, [*keys, "_range"])
            .withColumn(out, F.col("_before") + F.col("_within"))
            .drop("_range", "_counts", "_within", "_before"))


def neighbour(df: DataFrame, keys: list[str], range_col: Column, order: list[str], columns: list[str],
              out: str, after: bool = False) -> DataFrame:
    """Add ``out``: ``columns`` of the row before this one (or after it) among rows of the same keys.

    It is null for the first (or last) row of the keys. Keys and ranges must not be null.
    """
    step, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    ranged = df.withColumn("_range", range_col)
    seen = F.struct(*columns)
    edges = (ranged.groupBy(*keys, "_range").agg(edge(seen, F.struct(*order)).alias("_edge"))
             .select(*keys, "_range", step("_edge").over(Window.partitionBy(*keys).orderBy("_range"))
                     .alias("_outside")))
    return (ranged.withColumn("_inside", step(seen).over(Window.partitionBy(*keys, "_range").orderBy(*order)))
            .join(edges, [*keys, "_range"])
            .withColumn(out, F.coalesce("_inside", "_outside"))
            .drop("_range", "_inside", "_outside"))
