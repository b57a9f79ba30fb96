"""The counter store: cells of ``(counter_table, row_key, qualifier)`` holding integers.

The store keeps every written version of a cell with its write time; the current
value is the latest version. Jobs never read-modify-write single cells: a batch of
deltas is aggregated first (one row per cell), then added to the current cells with
one full outer join on the cell key, which Spark runs as a sort-merge join sharded by
cell. Row keys of the channel table are ``<channel>:<period>``; the device table is
keyed by the second (``yyyyMMddHHmmss``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import grain_of_label
from ..functions.text import integer_or_null

CELL_KEY = ["counter_table", "row_key", "qualifier"]

# Stored qualifiers of each report measure, by counter table.
CHANNEL_PV_UV = {"pv": "pv", "uv": "uv"}
CHANNEL_FRESHNESS = {"new_users": "newCount", "old_users": "oldCount"}
CHANNEL_REGION = {"region_pv": "regionPV", "region_uv": "regionUV",
                  "region_new": "regionNewCount", "region_old": "regionOldCount"}
DEVICE = {"network_count": "networkCount", "network_new": "networkNewCount",
          "network_old": "networkOldCount", "browser_count": "userBrowserCount",
          "browser_new": "userBrowserNewCount", "browser_old": "userBrowserOldCount"}
HOT_CHANNEL = {"clicks": "count"}


def cell_value(text: Column) -> Column:
    """A stored cell as an integer: trimmed; blank is 0; other non-integer text is null."""
    trimmed = F.trim(text)
    return F.when(trimmed == F.lit(""), F.lit(0).cast("bigint")).otherwise(
        integer_or_null(trimmed))


def current_cells(stored: DataFrame) -> DataFrame:
    """The latest version of every cell: ``counter_table, row_key, qualifier, value,
    written_at``. Versions with equal write times are copies of one another, so the
    latest is well defined; the aggregation keeps only fixed-width buffers and is
    combined map-side."""
    return (stored.groupBy(*CELL_KEY)
            .agg(F.max_by(cell_value(F.col("cell_value")), "written_at").alias("value"),
                 F.max("written_at").alias("written_at")))


def stored_measures(cells: DataFrame, table: str, qualifiers: dict[str, str],
                    key: str = "row_key") -> DataFrame:
    """Pivot current cells of one counter table into one row per row key, one column per
    measure (``qualifiers`` maps measure to stored qualifier). A null value counts 0.
    Row keys with none of the qualifiers are left out."""
    wanted = list(qualifiers.values())
    aggs = [F.sum(F.when(F.col("qualifier") == q, F.coalesce(F.col("value"), F.lit(0))))
            .cast("bigint").alias(m) for m, q in qualifiers.items()]
    return (cells.filter((F.col("counter_table") == table) & F.col("qualifier").isin(wanted))
            .groupBy(F.col("row_key").alias(key)).agg(*aggs))


def split_channel_key(df: DataFrame, key: str = "row_key") -> DataFrame:
    """``<channel>:<period>`` split at its last ``:`` into ``channel_id, grain, period``."""
    parts = F.regexp_extract(F.col(key), r"(?s)^(.*):([^:]*)$", 1)
    period = F.regexp_extract(F.col(key), r"(?s)^(.*):([^:]*)$", 2)
    has_colon = F.col(key).contains(":")
    return df.select(F.when(has_colon, parts).alias("channel_id"),
                     grain_of_label(F.when(has_colon, period)).alias("grain"),
                     F.when(has_colon, period).alias("period"),
                     *[c for c in df.columns if c != key])


def add_counts(stored: DataFrame, deltas: DataFrame, keys: list[str],
               measures: list[str]) -> DataFrame:
    """Stored plus delta per key, a missing side counting 0; keys of either side.

    Keys match null-safely, so a null key part (a click without a channel) still meets
    its stored row.
    """
    s, d = stored.alias("s"), deltas.alias("d")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
    return s.join(d, on, "full").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(f"s.{m}"), F.lit(0)) + F.coalesce(F.col(f"d.{m}"), F.lit(0)))
          .cast("bigint").alias(m) for m in measures])


def as_cells(wide: DataFrame, table: str, qualifiers: dict[str, str],
             key: Column) -> DataFrame:
    """Wide counter rows back to store cells ``counter_table, row_key, qualifier, value``."""
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(m).cast("bigint").alias("value"))
                      for m, q in qualifiers.items()])
    return wide.select(F.lit(table).alias("counter_table"), key.alias("row_key"),
                       F.inline(cells))


def accumulate(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add delta cells to base cells (``counter_table, row_key, qualifier, value``).

    A null base value counts 0; cells without a delta keep their value.
    """
    base_v = base.select(*CELL_KEY, F.coalesce(F.col("value"), F.lit(0)).alias("value"))
    delta_v = deltas.groupBy(*CELL_KEY).agg(F.sum("value").alias("value"))
    return add_counts(base_v, delta_v, CELL_KEY, ["value"])
