"""Traffic metrics over views and visitors.

The input rows come from :func:`tallyho.operators.visits.views_and_visitors`, or are flagged
clicks with ``views`` set to 1. Visitors are counted as flags (a visitor's first click in the
period), not as distinct counts, so each metric is a plain sum that Spark aggregates partially
on the map side: a hot channel or carrier costs one partial row per task, not a skewed shuffle
partition. Sums are taken by hour first; only those small totals are fanned out to periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import (GRAINS, LEGACY_DEVICE_KEY, LEGACY_HOUR_12, SECOND_KEY,
                                 periods_array)

GRAIN_KEYS = ["grain", "period"]


def _total(value: Column) -> Column:
    return F.sum(value).cast("bigint")


def traffic_by(rows: DataFrame, dims: list[str], measures: dict[str, str]) -> DataFrame:
    """The shared shape of the period metrics: sums per ``dims`` and period.

    ``measures`` maps output columns to ``weight`` (of all clicks), ``views`` (clicks),
    ``visitors`` (first clicks in the period), ``new`` and ``old`` (visitors by novelty).
    """
    wanted = sorted(set(measures.values()))
    is_new = F.col("is_new")
    by_hour = {"views": F.sum("views"), "new": F.count_if(is_new)}
    if "weight" in wanted:
        by_hour["weight"] = F.sum(F.col("weight") * F.col("views"))
    for grain, _, _ in GRAINS:
        first = F.col(f"is_first_{grain}")
        by_hour[f"visitors_{grain}"] = F.count_if(first)
        by_hour[f"old_{grain}"] = F.count_if(first & ~is_new)
    hourly = (rows.groupBy(*dims, F.date_trunc("hour", "event_time").alias("_hour"))
              .agg(*[total.alias(f"_{name}") for name, total in by_hour.items()]))
    periods = F.array(*[
        F.struct(F.lit(grain).alias("grain"), F.date_format("_hour", pattern).alias("period"),
                 *[F.col(f"_{m}" if m in by_hour else f"_{m}_{grain}").alias(f"_sum_{m}")
                   for m in wanted])
        for grain, pattern, _ in GRAINS])
    return (hourly.select(*dims, F.inline(periods)).groupBy(*dims, *GRAIN_KEYS)
            .agg(*[_total(F.col(f"_sum_{m}")).alias(name) for name, m in measures.items()]))


def hot_channels(clicks: DataFrame) -> DataFrame:
    """Total click weight per channel; every channel with a valid click, unranked."""
    return clicks.groupBy("channel_id").agg(F.sum("weight").cast("bigint").alias("clicks"))


def channel_pv_uv(rows: DataFrame) -> DataFrame:
    return traffic_by(rows, ["channel_id"], {"pv": "weight", "uv": "visitors"})


def channel_freshness(rows: DataFrame) -> DataFrame:
    return traffic_by(rows, ["channel_id"], {"new_users": "new", "old_users": "old"})


def channel_region(rows: DataFrame) -> DataFrame:
    return traffic_by(rows, ["channel_id", "country", "province", "city"],
                      {"pv": "views", "uv": "visitors", "new_users": "new", "old_users": "old"})


def region_totals(clicks: DataFrame) -> DataFrame:
    """Views and distinct visitors of the site, each country, province and city, per period.

    Columns below a row's level are null; an empty city is a city of its own. Clicks shrink to one row
    per visitor, place and hour before they are added up for every level, and a visitor is part of the
    key until the last step, so a busy place or the whole site never meets in one task.
    """
    place, seen = ["country", "province", "city"], ["grain", "period", "user_id"]
    hourly = (clicks.groupBy(*place, "user_id", F.date_trunc("hour", "event_time").alias("hour"))
              .agg(F.count("*").alias("views")))
    visitors = (hourly.select(*place, "user_id", "views", F.inline(periods_array(F.col("hour"))))
                .groupingSets([[*place[:depth], *seen] for depth in range(len(place) + 1)], *place, *seen)
                .agg(F.sum("views").alias("views"),
                     F.when(F.grouping("country") == 1, "site").when(F.grouping("province") == 1, "country")
                     .when(F.grouping("city") == 1, "province").otherwise("city").alias("level")))
    return (visitors.groupBy("level", *place, *GRAIN_KEYS)
            .agg(_total(F.col("views")).alias("pv"), F.count("*").alias("visitors")))


def usage_by(rows: DataFrame, dim: str) -> DataFrame:
    """Visits, new and returning visitors per value of ``dim`` (carrier, browser)."""
    return traffic_by(rows, [dim], {"visits": "views", "new_users": "new", "old_users": "old"})


def channel_report(rows: DataFrame) -> DataFrame:
    """The wide channel row: PV/UV, freshness and region counters in one aggregation."""
    report = traffic_by(rows, ["channel_id"], {
        "pv": "weight", "uv": "visitors", "new_users": "new", "old_users": "old",
        "region_pv": "views", "region_uv": "visitors", "region_new": "new", "region_old": "old"})
    return report.select(F.concat_ws(":", "channel_id", "period").alias("row_key"), "*")


def site_traffic(rows: DataFrame) -> DataFrame:
    """Site-wide views, clicks and visitors per period; visitors are first-in-period
    flags, which equal the distinct users of the period under site scope."""
    site = traffic_by(rows, [], {"pv": "weight", "clicks": "views", "uv": "visitors",
                                 "new_users": "new"})
    return site.withColumn("old_users", F.col("uv") - F.col("new_users"))


def channel_distinct_visitors(rows: DataFrame) -> DataFrame:
    """Distinct visitors per channel and period from channel-scope visits."""
    return traffic_by(rows, ["channel_id"], {"uv": "visitors", "new_users": "new"})


def device_report(rows: DataFrame) -> DataFrame:
    """Per-second carrier and browser counters, each click counted once."""
    count = _total(F.col("views"))
    new = F.count_if(F.col("is_new")).cast("bigint")
    old = F.count_if(F.col("is_first_hour") & ~F.col("is_new")).cast("bigint")
    return (rows.groupBy(F.date_format("event_time", SECOND_KEY).alias("row_key"))
            .agg(count.alias("network_count"), new.alias("network_new"),
                 old.alias("network_old"), count.alias("browser_count"),
                 new.alias("browser_new"), old.alias("browser_old")))


def top_channels_daily(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest channels of each UTC day, ranked without shared ranks.

    The ranking window runs over the per-(day, channel) totals, so a day's group holds
    one row per channel that day, never the clicks themselves.
    """
    daily = (clicks.groupBy(F.date_format("event_time", "yyyyMMdd").alias("day"), "channel_id")
             .agg(F.sum("weight").cast("bigint").alias("clicks")))
    rank = F.row_number().over(Window.partitionBy("day")
                               .orderBy(F.desc("clicks"), F.asc("channel_id")))
    return (daily.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("day", "rank", "channel_id", "clicks"))


def _legacy_rows(rows: DataFrame) -> DataFrame:
    """Per input row, what the legacy sinks add: one row per period label and sink."""
    one = F.col("views").cast("bigint")
    zero = F.lit(0).cast("bigint")
    new = F.col("is_new").cast("bigint")
    weight = F.col("weight").cast("bigint") * F.col("views")

    def row(pattern: str, pvuv: bool, rest: bool) -> Column:
        return F.struct(
            F.date_format("event_time", pattern).alias("period"),
            (weight if pvuv else zero).alias("pv"),
            (new if pvuv else zero).alias("uv"),
            (new if rest else zero).alias("new_users"),
            zero.alias("old_users"),
            (one if rest else zero).alias("region_pv"),
            (new if rest else zero).alias("region_uv"),
            (new if rest else zero).alias("region_new"),
            (new if rest else zero).alias("region_old"))

    added = F.array(row("yyyyMMddHH", True, False), row(LEGACY_HOUR_12, False, True),
                    row("yyyyMMdd", True, True), row("yyyyMM", True, True))
    return rows.select("channel_id", F.inline(added))


def channel_report_as_written(rows: DataFrame) -> DataFrame:
    """Channel counters as the legacy jobs computed them, for migration parity checks.

    Every first-visit flag equals ``is_new``; PV/UV label hours on a 24-hour clock and
    the other sinks on a 12-hour clock, so 01:00 and 13:00 share a row there; the
    returning-visitor counter stays 0 and the region one repeats the new count.
    """
    measures = ["pv", "uv", "new_users", "old_users", "region_pv", "region_uv",
                "region_new", "region_old"]
    return (_legacy_rows(rows)
            .groupBy(F.concat_ws(":", "channel_id", "period").alias("row_key"))
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in measures]))


def device_report_as_written(rows: DataFrame) -> DataFrame:
    """Device counters as the legacy jobs keyed and tripled them, for parity checks."""
    count = (F.sum("views") * 3).cast("bigint")
    new = (F.count_if(F.col("is_new")) * 3).cast("bigint")
    return (rows.groupBy(F.date_format("event_time", LEGACY_DEVICE_KEY).alias("row_key"))
            .agg(count.alias("network_count"), new.alias("network_new"),
                 new.alias("network_old"), count.alias("browser_count"),
                 new.alias("browser_new"), new.alias("browser_old")))
