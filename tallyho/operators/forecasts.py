"""Expected traffic of each channel, hour by hour, from its volume and the rhythm of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 168
# How many views of its own a channel needs until its own rhythm counts as much as that of the whole site.
OWN_RHYTHM = 3000


def hourly_forecast(clicks: DataFrame, start: str, weeks: int = 4) -> DataFrame:
    """Views and expected views of each channel for every hour of the week from ``start`` (UTC).

    Only clicks before ``start`` shape the forecast: the channel's mean weekly views of the last ``weeks`` weeks,
    spread over the week by its own hours as far as it has enough views, and else by the site's days and hours.
    Channels without a click before ``start`` are left out. Returns channel_id, hour, views and forecast.
    """
    begins = F.unix_seconds(F.to_timestamp(F.lit(start)))
    ahead = F.floor((F.unix_seconds("event_time") - begins) / 3600)
    counted = lambda low, high: F.coalesce(F.sum(F.when(ahead.between(low, high - 1), F.col("weight"))), F.lit(0))
    # At most one row per channel and hour of the week, however many clicks there are.
    hourly = clicks.groupBy("channel_id", F.pmod(ahead, F.lit(HOURS)).cast("int").alias("slot")).agg(
        counted(-HOURS * weeks, 0).alias("past"), counted(0, HOURS).alias("views"), (F.min(ahead) < 0).alias("known"))
    site = lambda slot, name: F.broadcast(hourly.groupBy(slot.alias(name)).agg(F.sum("past").alias(f"{name}_views")))
    day, hour = F.floor(F.col("slot") / 24), F.col("slot") % 24
    channels = hourly.groupBy("channel_id").agg(
        F.sum("past").alias("total"), F.bool_or("known").alias("known"),
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("past", "views")))).alias("seen")).where("known")
    rows = (channels.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
            .withColumns({"own": F.try_element_at("seen", "slot"), "day": day, "hour_of_day": hour})
            .join(site(day, "day"), "day", "left").join(site(hour, "hour_of_day"), "hour_of_day", "left")
            .join(F.broadcast(hourly.agg(F.sum("past").alias("site_views")).withColumn("known", F.lit(True))), "known"))
    none = F.lit(0)
    usual = F.try_divide(F.col("day_views") * F.col("hour_of_day_views").cast("double"),
                         F.col("site_views") * F.col("site_views").cast("double"))
    share = (F.coalesce("own.past", none) + OWN_RHYTHM * F.coalesce(usual, none)) / (F.col("total") + OWN_RHYTHM)
    return rows.select(
        "channel_id", F.date_format(F.timestamp_seconds(begins + F.col("slot") * 3600), "yyyyMMddHH").alias("hour"),
        F.coalesce("own.views", none).cast("long").alias("views"), (F.col("total") / weeks * share).alias("forecast"))
