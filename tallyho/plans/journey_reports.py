"""Reports on what visitors do over time, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecasts, journeys, sketches
from ..session import job_folder
from .change_reports import decode_changes
from .click_reports import stored_profiles, valid_clicks


def channel_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.dwell_time(valid_clicks(
        spark, tables_dir, ["event_time", "channel_id", "entry_time", "leave_time"]))


def resent_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.resent_clicks(valid_clicks(
        spark, tables_dir, ["event_time", "user_id", "channel_id", "weight", "visit_key"]))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    return journeys.retention(clicks, stored_profiles(spark, tables_dir))


def source_cart_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = valid_clicks(spark, tables_dir, ["user_id", "event_time", "source"])
    return journeys.cart_conversion(clicks, decode_changes(spark, tables_dir))


def returning_visitors_between_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Visitors of each channel on either and on both of any two days.

    The summaries of all channels and days are written below ``root``; the answers come from them alone.
    """
    folder = f"{root or job_folder(spark, 'returning_visitors')}/summaries"
    clicks = valid_clicks(spark, tables_dir, ["user_id", "channel_id", "event_time"])
    sketches.visitor_summaries(clicks).write.mode("overwrite").parquet(folder)
    return sketches.returning_visitors(spark.read.parquet(folder))


def channel_traffic_forecast(spark: SparkSession, tables_dir: str, start: str = "2026-04-28 00:00:00") -> DataFrame:
    """Each channel's hourly views in the week from ``start`` beside what was to be expected before it."""
    return forecasts.hourly_forecast(valid_clicks(spark, tables_dir, ["channel_id", "event_time", "weight"]), start)
