"""Click analytics reports over a folder of tables.

Each function takes a session and the folder holding the input tables and returns
the report as a DataFrame, built lazily so Spark can prune and push down. Clicks are
decoded from the raw ``click_lines`` topic records every time: records that fail to
decode are left out (see :func:`click_rejects`) and duplicated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as ck
from ..operators import metrics, sketches, visits
from ..session import job_folder, use_utc
from ..sources.store import run_writer
from ..sources.tables import read_table

FLAGS = visits.FLAG_COLUMNS


def click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "click_lines")


def valid_clicks(spark: SparkSession, tables_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    return ck.decode_clicks(click_lines(spark, tables_dir), columns)


def stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.known_profiles(read_table(spark, tables_dir, "visitor_state"))


def site_traffic_rows(spark: SparkSession, tables_dir: str, columns: list[str],
                      with_profiles: bool = False) -> DataFrame:
    """Views and site-scope visitors of all valid clicks, optionally continuing stored profiles."""
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"] + columns)
    profiles = stored_profiles(spark, tables_dir) if with_profiles else None
    return visits.views_and_visitors(clicks, profiles)


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.decode_envelopes(click_lines(spark, tables_dir))


def decode_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_clicks(spark, tables_dir)


def click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.click_rejects(click_lines(spark, tables_dir))


def dedupe_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.dedupe_records(click_lines(spark, tables_dir))


def expand_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["event_time", "user_id", "channel_id", "weight"])
    return ck.expand_periods(clicks)


def flag_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    return visits.flag_visits(clicks).select(*ck.POSITION, "user_id", "event_time", *FLAGS)


def flag_visits_channel_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "channel_id", "event_time"])
    return visits.flag_visits(clicks, scope="channel").select(
        *ck.POSITION, "user_id", "channel_id", *FLAGS)


def flag_visits_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    flagged = visits.flag_visits(clicks, stored_profiles(spark, tables_dir))
    return flagged.select(*ck.POSITION, "user_id", *FLAGS)


def attach_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id"])
    return visits.attach_profile(clicks, read_table(spark, tables_dir, "visitor_state"))


def visitor_profiles(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The stored profiles brought up to date with the clicks, written below ``root``."""
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    write = run_writer(spark, root or job_folder(spark, "visitor_profiles"), "profiles")
    return write("profiles", visits.visitor_profiles(clicks, read_table(spark, tables_dir, "visitor_state")))


def monotonic_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["event_time"])
    return (visits.monotonic_time(clicks)
            .select(*ck.POSITION, "event_time", "stream_time",
                    (F.col("stream_time") > F.col("event_time")).alias("is_late")))


def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["event_time", "user_id", "channel_id"])
    return visits.late_clicks(clicks).select(
        *ck.POSITION, "user_id", "channel_id", "event_time", "stream_time", "lateness_ms")


def click_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long a job should wait for late clicks: the delay that covers each share of them."""
    timed = visits.monotonic_time(valid_clicks(spark, tables_dir, ["event_time"]))
    return sketches.lateness_profile(timed, [0.5, 0.9, 0.95, 0.99, 0.999])


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.region_totals(valid_clicks(
        spark, tables_dir, ["event_time", "user_id", "country", "province", "city"]))


def hot_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hot_channels(valid_clicks(spark, tables_dir, ["channel_id", "weight"]))


def channel_pv_uv(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["channel_id", "weight"], with_profiles)
    return metrics.channel_pv_uv(rows)


def channel_freshness(spark: SparkSession, tables_dir: str,
                      with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["channel_id"], with_profiles)
    return metrics.channel_freshness(rows)


def channel_region(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    dims = ["channel_id", "country", "province", "city"]
    rows = site_traffic_rows(spark, tables_dir, dims, with_profiles)
    return metrics.channel_region(rows)


def network_usage(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["network"], with_profiles)
    return metrics.usage_by(rows, "network")


def browser_usage(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["browser"], with_profiles)
    return metrics.usage_by(rows, "browser")


def channel_report(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["channel_id", "weight"], with_profiles)
    return metrics.channel_report(rows)


def channel_report_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one batch of clicks adds to the channel counters of a store with known visitors."""
    return channel_report(spark, tables_dir, with_profiles=True)


def device_report(spark: SparkSession, tables_dir: str, with_profiles: bool = False) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, [], with_profiles)
    return metrics.device_report(rows)


def channel_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = site_traffic_rows(spark, tables_dir, ["channel_id", "weight"])
    return metrics.channel_report_as_written(rows)


def device_report_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.device_report_as_written(site_traffic_rows(spark, tables_dir, []))


def site_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.site_traffic(site_traffic_rows(spark, tables_dir, ["weight"])).select(
        "grain", "period", "pv", "clicks", "uv", "new_users", "old_users")


def top_channels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["event_time", "channel_id", "weight"])
    return metrics.top_channels_daily(clicks)


def channel_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "channel_id", "event_time"])
    return metrics.channel_distinct_visitors(visits.views_and_visitors(clicks, scope="channel"))


def approx_channel_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "channel_id", "event_time"])
    return sketches.approx_channel_uv(clicks)


def approx_site_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    return sketches.approx_site_uv(clicks)


def approx_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["channel_id", "weight"])
    return sketches.approx_top_channels(clicks)


def wrap_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ck.wrap_clicks(read_table(spark, tables_dir, "posted_clicks"))


def publish_clicks(spark: SparkSession, tables_dir: str, root: str | None = None,
                   partitions: int = 4) -> DataFrame:
    """Topic records of posted clicks, written below ``root`` in a folder per topic partition.

    A user's clicks share a partition; clicks without a key are spread over all of them.
    """
    use_utc(spark)
    records = ck.publish_clicks(read_table(spark, tables_dir, "posted_clicks"))
    part = F.pmod(F.xxhash64(F.coalesce("record_key", F.col("request_id").cast("string"))), F.lit(partitions))
    write = run_writer(spark, root or job_folder(spark, "publish_clicks"), "topic")
    return write("topic", records.withColumn("topic_partition", part), folders="topic_partition").select(
        records.columns)
