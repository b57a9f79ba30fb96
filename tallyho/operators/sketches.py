"""Small-memory estimates: distinct counts and heavy hitters.

Distinct visitors use Spark's HyperLogLog++ aggregate (``approx_count_distinct``),
which merges fixed-size registers map-side. Heavy hitters use a weighted
Misra-Gries summary per partition, computed in Arrow batches: each partition keeps at
most ``counters`` candidates, so every estimate undercounts by at most
``W / (counters + 1)`` of the total weight ``W``; the per-partition summaries are
summed with an ordinary aggregation, which keeps that bound.

Visitors of two days are compared through theta sketches, which can be united and
intersected after they were written. Lateness is summed up in quantile (KLL) sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import GRAINS


def approx_distinct(df: DataFrame, keys: list, column: str,
                    rsd: float = 0.02) -> DataFrame:
    """Estimated distinct values of ``column`` per group; at least 1 for any group."""
    estimate = F.greatest(F.lit(1).cast("bigint"), F.approx_count_distinct(column, rsd))
    return df.groupBy(*keys).agg(estimate.alias("uv_estimate"))


def approx_channel_uv(clicks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per channel and UTC day."""
    return approx_distinct(
        clicks, ["channel_id", F.date_format("event_time", "yyyyMMdd").alias("day")],
        "user_id", rsd)


def approx_site_uv(clicks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors of the site per hour, day and month."""
    periods = F.array(*[F.struct(F.lit(g).alias("grain"),
                                 F.date_format("event_time", p).alias("period"))
                        for g, p, _ in GRAINS])
    expanded = clicks.select("user_id", F.inline(periods))
    return approx_distinct(expanded, ["grain", "period"], "user_id", rsd)


def heavy_hitters(df: DataFrame, key: str, weight: str, counters: int = 2000) -> DataFrame:
    """Candidate heavy keys with lower-bound weight estimates (weighted Misra-Gries)."""

    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf.groupby(key, sort=False)[weight].sum().astype("int64")
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({key: summary.index.astype(str),
                            "estimate": summary.values.astype("int64")})

    partial = (df.select(F.col(key).cast("string").alias(key),
                         F.col(weight).cast("bigint").alias(weight))
               .mapInPandas(summarize, f"{key} STRING, estimate BIGINT"))
    return partial.groupBy(key).agg(F.sum("estimate").cast("bigint").alias("estimate"))


def approx_top_channels(clicks: DataFrame, k: int = 10, counters: int = 2000) -> DataFrame:
    """The ``k`` heaviest channels by click weight, estimated in one pass."""
    candidates = heavy_hitters(clicks.filter(F.col("weight") > 0), "channel_id", "weight",
                               counters)
    top = candidates.orderBy(F.desc("estimate"), F.asc("channel_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("estimate"), F.asc("channel_id")))
    return top.select(rank.cast("int").alias("rank"), "channel_id",
                      F.col("estimate").alias("clicks_estimate"))


def visitor_summaries(clicks: DataFrame, log_entries: int = 12) -> DataFrame:
    """One theta sketch of the visitors of each channel and UTC day: ``channel_id, day, visitors``.

    A sketch keeps at most ``2 ** log_entries`` hashes (32 KB at 12), whatever the number of visitors.
    """
    # Sketches skip empty texts, so they get the hash of an id.
    return (clicks.groupBy("channel_id", F.date_format("event_time", "yyyyMMdd").alias("day"))
            .agg(F.theta_sketch_agg(F.xxhash64("user_id"), log_entries).alias("visitors")))


def returning_visitors(summaries: DataFrame) -> DataFrame:
    """For every two days of a channel, how many visitors came on either and on both.

    With sketches of 4,096 hashes the standard error of both figures is at most 1.6 % of the visitors on
    either day; days with fewer visitors than that are exact.
    """
    earlier = summaries.select("channel_id", F.col("day").alias("day_a"), F.col("visitors").alias("a"))
    later = summaries.select("channel_id", F.col("day").alias("day_b"), F.col("visitors").alias("b"))
    either = F.theta_sketch_estimate(F.theta_union("a", "b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (earlier.join(later, "channel_id").where("day_a < day_b")
            .select("channel_id", "day_a", "day_b", either.alias("visitors_either"),
                    F.least(both, either).alias("visitors_both")))


def lateness_profile(timed: DataFrame, shares: list[float], size: int = 1 << 15) -> DataFrame:
    """The delay that covers each share of the clicks, per topic partition and for all (null).

    ``timed`` holds ``topic_partition, event_time, stream_time``. Sketches of this size miss the rank of a
    share by about 0.0002; the delays are values that occur, and groups of up to ``size`` clicks are exact.
    """
    lateness = F.unix_millis("stream_time") - F.unix_millis("event_time")
    parts = timed.groupBy("topic_partition").agg(
        F.count("*").alias("clicks"), F.kll_sketch_agg_bigint(lateness, size).alias("sketch"))
    groups = (parts.groupingSets([["topic_partition"], []], "topic_partition")
              .agg(F.sum("clicks").alias("clicks"), F.kll_merge_agg_bigint("sketch", size).alias("sketch"))
              .where("clicks > 0"))
    delays = F.array(*[F.struct(F.lit(share).alias("share"), F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(share)).alias("delay_ms")) for share in shares])
    return groups.select("topic_partition", "clicks", F.inline(delays)).select(
        "topic_partition", "share", "clicks", "delay_ms")
