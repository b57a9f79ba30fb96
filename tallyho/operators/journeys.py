"""What visitors do over time: stays, repeated posts, returns and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import GRAINS
from .changes import CART_TABLE, last_value
from .clicks import POSITION
from .visits import ORDER


def dwell_time(clicks: DataFrame) -> DataFrame:
    """Total and median stay per channel and period, from entry and leave times.

    Clicks are first counted per channel, hour and stay. The exact median then comes from running
    sums over these counts, so a channel costs one row per distinct stay, not one per click.
    """
    stay = F.unix_millis("leave_time") - F.unix_millis("entry_time")
    hourly = (clicks.groupBy("channel_id", F.date_trunc("hour", "event_time").alias("hour"),
                             F.when(stay >= 0, stay).alias("stay"))
              .agg(F.count("*").alias("n")))
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"),
                                 F.date_format("hour", pattern).alias("period"))
                        for grain, pattern, _ in GRAINS])
    keys = ["channel_id", "grain", "period"]
    counts = (hourly.select("channel_id", F.inline(periods), "stay", "n")
              .groupBy(*keys, "stay").agg(F.sum("n").alias("n")))
    timed = F.when(F.col("stay").isNotNull(), F.col("n")).otherwise(0)
    period = Window.partitionBy(*keys)
    shortest_first = period.orderBy(F.asc_nulls_last("stay")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("timed", timed)
              .withColumns({"upto": F.sum("timed").over(shortest_first),
                            "total": F.sum("timed").over(period)}))
    holds = lambda place: F.when((place > F.col("upto") - F.col("timed")) & (place <= F.col("upto")),
                                 F.col("stay"))
    lower = F.max(holds(F.floor((F.col("total") + 1) / 2)))
    upper = F.max(holds(F.floor(F.col("total") / 2) + 1))
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("clicks"), F.sum("timed").alias("timed_clicks"),
        F.coalesce(F.sum(F.col("stay") * F.col("n")), F.lit(0)).alias("dwell_ms"),
        ((lower + upper) / 2).alias("median_ms"))


def resent_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks whose twelve fields equal those of an earlier click, with that click's position."""
    # The whole original is kept, so that both sides of the join share one shuffle of the clicks.
    columns = ORDER + [c for c in clicks.columns if c not in [*ORDER, "visit_key"]]
    originals = (clicks.groupBy("visit_key")
                 .agg(F.min(F.struct(*columns)).alias("original"), F.count("*").alias("posts"))
                 .filter("posts > 1"))
    first = F.col("original")
    repeated = ((F.col("topic_partition") != first["topic_partition"])
                | (F.col("record_offset") != first["record_offset"]))
    return clicks.join(originals, "visit_key").filter(repeated).select(
        *POSITION, "user_id", "channel_id", "weight",
        first["topic_partition"].alias("first_partition"),
        first["record_offset"].alias("first_offset"),
        (F.unix_millis("event_time") - F.unix_millis(first["event_time"])).alias("delay_ms"))


def retention(clicks: DataFrame, profiles: DataFrame) -> DataFrame:
    """How many of the visitors first seen on a day came back on each later day.

    Visitors with a stored profile are not new and are left out.
    """
    days = (clicks.select("user_id", F.to_date("event_time").alias("day")).distinct()
            .join(profiles, "user_id", "left_anti"))
    cohort = F.min("day").over(Window.partitionBy("user_id"))
    counts = (days.withColumn("cohort", cohort)
              .groupBy("cohort", F.date_diff("day", "cohort").alias("day_offset"))
              .agg(F.count("*").alias("users")))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select(F.date_format("cohort", "yyyyMMdd").alias("cohort_day"), "day_offset",
                         size.alias("cohort_users"), "users")


def cart_conversion(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily visitors of each traffic source, and those who put something into a cart that day."""
    day = F.date_format("event_time", "yyyyMMdd").alias("day")
    visitors = clicks.select(day, "source", "user_id").distinct()
    added = F.try_to_timestamp(last_value(F.col("columns"), "addTime"), F.lit("yyyy-MM-dd HH:mm:ss"))
    carts = (changes.filter((F.col("table_name") == CART_TABLE) & (F.col("op") == "INSERT"))
             .select(F.date_format(added, "yyyyMMdd").alias("day"),
                     last_value(F.col("columns"), "userid").alias("user_id"))
             .filter("day is not null and user_id <> ''").distinct()
             .withColumn("added", F.lit(True)))
    return (visitors.join(carts, ["day", "user_id"], "left").groupBy("day", "source")
            .agg(F.count("*").alias("visitors"), F.count("added").alias("cart_users")))


# A click more than this many minutes after the one before begins a new session.
SESSION_GAP = 30


def session_parts(clicks: DataFrame) -> DataFrame:
    """The clicks of each user and half hour as one part of a session.

    Clicks of one half hour are never far enough apart to belong to different sessions, so however many clicks
    a user makes, the parts are bounded by the time they span.
    """
    click = F.struct("event_time", *POSITION, "channel_id", "source")
    half_hour = F.floor(F.unix_seconds("event_time") / (60 * SESSION_GAP))
    return clicks.groupBy("user_id", half_hour.alias("_slot")).agg(
        F.min(click).alias("first"), F.max(click).alias("last"), F.count("*").alias("clicks"),
        F.collect_set("channel_id").alias("channels")).drop("_slot")


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Parts of sessions (and whole ones) of which no more than ``SESSION_GAP`` minutes part any two, put together."""
    by_start = Window.partitionBy("user_id").orderBy("first")
    reached = F.max("last.event_time").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first.event_time") > reached + F.make_dt_interval(mins=F.lit(SESSION_GAP)), F.lit(True))
    return (parts.withColumn("_begins", begins.cast("int"))
            .withColumn("_session", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"),
                 F.array_distinct(F.flatten(F.collect_list("channels"))).alias("channels")).drop("_session"))


def session_rows(sessions: DataFrame) -> DataFrame:
    """One row per session with where it began and ended and what brought the visitor."""
    return sessions.select(
        "user_id", F.col("first.event_time").alias("session_start"), F.col("last.event_time").alias("session_end"),
        "clicks", F.size("channels").cast("long").alias("channels"), F.col("first.channel_id").alias("landing_channel"),
        F.col("last.channel_id").alias("exit_channel"), F.col("first.source").alias("source"))
