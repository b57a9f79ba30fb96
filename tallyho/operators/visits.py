"""Visitor state: profiles, visit flags and event-time ordering.

A click is *new* when its user has no earlier visit, and *first* in an hour, day or
month when the user's previous visit falls in an earlier period of that grain. With
clicks ordered by ``(event_time, topic_partition, record_offset)``, the previous click
lies in an earlier period exactly when the click is the earliest of its user in that
period. So the flags come from the earliest click per (user, hour), found with a partial
(map-side) ``min``, and a look at the user's previous hour with a click. A user holding a
large share of all clicks never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import epoch_ms_or_null
from .clicks import POSITION
from .ordered import running_max

ORDER = ["event_time", "topic_partition", "record_offset"]
UNITS = ["hour", "day", "month"]
FLAG_COLUMNS = ["is_new", "is_first_hour", "is_first_day", "is_first_month"]


def known_profiles(visitor_state: DataFrame) -> DataFrame:
    """Usable stored profiles: ``user_id, stored_first, stored_last`` (timestamps).

    A profile is usable when its first visit, trimmed, is a decimal integer of epoch
    milliseconds between the years 1 and 9999. The last visit falls back to the first when it is none.
    """
    first = epoch_ms_or_null(F.trim(F.col("first_visit_time")))
    last = epoch_ms_or_null(F.trim(F.col("last_visit_time")))
    return (visitor_state
            .select("user_id",
                    F.timestamp_millis(first).alias("stored_first"),
                    F.timestamp_millis(F.coalesce(last, first)).alias("stored_last"))
            .filter(F.col("stored_first").isNotNull()))


def attach_profile(clicks: DataFrame, visitor_state: DataFrame) -> DataFrame:
    """Each click with its user's stored profile; ``known`` false without a usable one.

    The profile side has one row per user, so the only skew is on the click side,
    which adaptive execution splits (skew-join) when one user dominates.
    """
    profiles = known_profiles(visitor_state)
    return (clicks.select(*POSITION, "user_id")
            .join(profiles, "user_id", "left")
            .select(*POSITION, "user_id",
                    F.col("stored_first").isNotNull().alias("known"),
                    "stored_first", "stored_last"))


def first_visits(clicks: DataFrame, profiles: DataFrame | None = None,
                 scope: str = "site") -> DataFrame:
    """The clicks that are first of their visitor in an hour, with their four flags.

    Only these clicks can carry a flag: the first click of a day or month is also the first
    of its hour. The minimum per visitor and hour is combined on the map side, so a visitor
    with a large share of all clicks costs one partial row per task and hour; the window then
    sees at most one row per visitor and hour. All columns of ``clicks`` are kept.

    ``scope="site"`` keys the visitor state by user alone, so a visitor is credited to
    the channel of their first click in a period; ``scope="channel"`` keys it by user
    and channel. ``profiles`` (from :func:`known_profiles`) act as one earlier visit
    at ``stored_last`` before all of a known user's clicks; site scope only.
    """
    if profiles is not None and scope != "site":
        raise ValueError("stored profiles are kept per user; use scope='site'")
    keys = ["user_id"] if scope == "site" else ["user_id", "channel_id"]
    columns = ORDER + [c for c in clicks.columns if c not in ORDER]
    firsts = (clicks.groupBy(*[F.col(k).alias(f"_{k}") for k in keys],
                             F.date_trunc("hour", "event_time").alias("_hour"))
              .agg(F.min(F.struct(*columns)).alias("_first")))
    previous = F.lag("_hour").over(Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_hour"))
    if profiles is not None:
        stored = profiles.select(F.col("user_id").alias("_user_id"), "stored_last")
        firsts = firsts.join(stored, "_user_id", "left")
        previous = F.coalesce(previous, F.col("stored_last"))
    firsts = firsts.withColumn("_previous", previous)
    is_new = F.col("_previous").isNull()
    later = [(is_new | (F.date_trunc(u, "_hour") > F.date_trunc(u, "_previous")))
             .alias(f"is_first_{u}") for u in UNITS]
    return firsts.select(*[F.col("_first")[c].alias(c) for c in clicks.columns],
                         is_new.alias("is_new"), *later)


def flag_visits(clicks: DataFrame, profiles: DataFrame | None = None,
                scope: str = "site") -> DataFrame:
    """Add ``is_new, is_first_hour, is_first_day, is_first_month`` to every click.

    See :func:`first_visits`. The flags are joined on the topic position, by which the
    de-duplicated clicks are partitioned already. Metrics need no flags on every click;
    they take the smaller :func:`views_and_visitors`.
    """
    flags = first_visits(clicks, profiles, scope).select(*POSITION, *FLAG_COLUMNS)
    return clicks.join(flags, POSITION, "left").fillna(False, FLAG_COLUMNS)


def views_and_visitors(clicks: DataFrame, profiles: DataFrame | None = None,
                       scope: str = "site") -> DataFrame:
    """Rows whose sums are the traffic metrics: every click as a view, every first as a visitor.

    Views have ``views`` 1 and no flag set; visitors (:func:`first_visits`) have ``views`` 0 and
    their flags. So flags never travel back to the clicks, and metrics sum both kinds of rows.
    """
    # Valid clicks have a user. Asking for it here gives both kinds of rows the same input
    # columns, so that Spark decodes and de-duplicates the clicks once for both.
    views = clicks.filter(F.col("user_id").isNotNull()).select(
        *clicks.columns, *[F.lit(False).alias(c) for c in FLAG_COLUMNS], F.lit(1).alias("views"))
    visitors = first_visits(clicks, profiles, scope).withColumn("views", F.lit(0))
    return views.unionByName(visitors)


def arrival_range(width_seconds: int = 3600) -> Column:
    """Arrival-time ranges for :func:`running_max`: ``record_ts`` cut into fixed widths."""
    return F.floor(F.unix_micros(F.col("record_ts")) / F.lit(width_seconds * 1_000_000))


def flag_visits_by_arrival(clicks: DataFrame, profiles: DataFrame | None = None,
                           range_seconds: int = 3600) -> DataFrame:
    """Visit flags as a live job assigns them: by what arrived before each click.

    Arrival order is ``(record_ts, topic_partition, record_offset)``. ``prev_time`` is
    the latest event time among the user's earlier arrivals and the stored last visit;
    a click with neither is new. A late click is judged against everything that
    arrived before it, even clicks with later event times.
    """
    arrival = ["record_ts", "topic_partition", "record_offset"]
    ranked = running_max(clicks, ["user_id"], arrival_range(range_seconds), arrival,
                         "event_time", "_seen_max", inclusive=False)
    if profiles is not None:
        ranked = ranked.join(profiles.select("user_id", "stored_last"), "user_id", "left")
    else:
        ranked = ranked.withColumn("stored_last", F.lit(None).cast("timestamp"))
    prev = F.greatest(F.col("_seen_max"), F.col("stored_last"))
    is_new = prev.isNull()
    return (ranked
            .withColumn("is_new", is_new)
            .withColumns({f"is_first_{u}": is_new | (F.date_trunc(u, "event_time")
                                                     > F.date_trunc(u, prev))
                          for u in UNITS})
            .drop("_seen_max", "stored_last"))


def visit_span(clicks: DataFrame) -> DataFrame:
    """Earliest and latest click per user (partial aggregation absorbs heavy users)."""
    return clicks.groupBy("user_id").agg(F.min("event_time").alias("first_click"),
                                         F.max("event_time").alias("last_click"))


def merge_profiles(profiles: DataFrame, span: DataFrame) -> DataFrame:
    """Combine stored profiles with click spans; the last visit never moves back."""
    return (profiles.join(span, "user_id", "full")
            .select("user_id",
                    F.least("stored_first", "first_click").alias("first_visit"),
                    F.greatest("stored_last", "last_click").alias("last_visit")))


def fold_profiles(state: DataFrame, span: DataFrame) -> DataFrame:
    """Fold one batch's click spans into profiles ``user_id, first_visit, last_visit``."""
    return merge_profiles(state.select("user_id", F.col("first_visit").alias("stored_first"),
                                       F.col("last_visit").alias("stored_last")), span)


def visitor_profiles(clicks: DataFrame, visitor_state: DataFrame) -> DataFrame:
    """Updated profiles: every known or clicking user with first and latest visit."""
    return merge_profiles(known_profiles(visitor_state), visit_span(clicks))


def profile_updates(clicks: DataFrame, visitor_state: DataFrame) -> DataFrame:
    """The column updates a click batch makes to the stored profile table.

    Every clicking user gets ``last_visit_time``; users without a stored row also get
    ``first_visit_time``. Values are epoch milliseconds as decimal text, as stored.
    Columns that are not supplied are null.
    """
    span = visit_span(clicks)
    stored = visitor_state.select("user_id", F.lit(True).alias("_stored"))
    return (span.join(stored, "user_id", "left")
            .select("user_id",
                    F.when(F.col("_stored").isNull(),
                           F.unix_millis("first_click").cast("string")).alias("first_visit_time"),
                    F.unix_millis("last_click").cast("string").alias("last_visit_time")))


def monotonic_time(clicks: DataFrame, offsets_per_range: int = 1 << 16) -> DataFrame:
    """Add ``stream_time``: the running maximum event time of the click's topic partition.

    The maximum runs over valid clicks of the partition at offsets not after this one,
    so a straggler is moved forward to the time the stream had reached. A partition
    is cut into offset ranges so that no task sorts a whole partition.
    """
    ranges = F.floor(F.col("record_offset") / F.lit(offsets_per_range))
    return running_max(clicks, ["topic_partition"], ranges, ["record_offset"],
                       "event_time", "stream_time", inclusive=True)


def late_clicks(clicks: DataFrame, delay_ms: int = 2000,
                offsets_per_range: int = 1 << 16) -> DataFrame:
    """Clicks more than ``delay_ms`` behind their partition's running maximum event time."""
    timed = monotonic_time(clicks, offsets_per_range)
    lateness = F.unix_millis("stream_time") - F.unix_millis("event_time")
    return (timed.withColumn("lateness_ms", lateness)
            .filter(F.col("lateness_ms") > delay_ms))
