"""Carts per traffic source, and the six metrics of the click job fed from one stream."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tallyho.operators import journeys
from tallyho.plans import click_reports, store_reports, stream_reports

from compare import rows_of_spark
from conftest import tables_dir


def test_visitors_who_fill_a_cart_on_the_day_of_their_visit(spark):
    day = datetime.datetime(2026, 3, 1, 12)
    clicks = spark.createDataFrame(
        [("1", day, "ad"), ("1", day, "search"), ("1", day, "ad"), ("2", day, "ad"), ("3", day, "ad")],
        "user_id string, event_time timestamp, source string")
    cart = lambda op, user, time: ("shopCartAnalysis", op, [("userid", "9"), ("userid", user), ("addTime", time)])
    changes = spark.createDataFrame(
        [cart("INSERT", " 1 ", "2026-03-01 23:59:59"), cart("INSERT", "2", "2026-03-02 00:00:00"),
         cart("UPDATE", "3", "2026-03-01 10:00:00"), cart("INSERT", "3", "yesterday"), cart("INSERT", " ", None)],
        "table_name string, op string, columns array<struct<name: string, value: string>>")
    got = rows_of_spark(journeys.cart_conversion(clicks, changes))
    assert got == [("20260301", "ad", 3, 1), ("20260301", "search", 1, 1)]


def test_all_click_metrics_from_one_stream(spark):
    folder, root = tables_dir("odd"), tempfile.mkdtemp(prefix="metrics-", dir="/tmp")
    cells = rows_of_spark(stream_reports.stream_run_metrics(spark, folder, root))
    values = {(metric, key, measure): value for metric, key, measure, value in cells}
    assert len(values) == len(cells)
    hot = store_reports.hot_channel_counters(spark, folder).collect()
    assert {row.channel_id: row.clicks for row in hot} == {
        key: value for (metric, key, _), value in values.items() if metric == "hot_channels"}
    views = store_reports.channel_pv_uv_counters(spark, folder).collect()
    assert {f"{row.channel_id}:{row.period}": row.pv for row in views} == {
        key: value for (_, key, measure), value in values.items() if measure == "pv"}
    flags = stream_reports.stream_flag_visits(spark, folder)
    new = sum(value for (metric, key, measure), value in values.items()
              if (metric, measure) == ("network_usage", "new_users") and len(key.rsplit(":", 1)[1]) == 6)
    assert new == flags.where("is_new").count()
    rejects = spark.read.parquet(*[f.path for f in os.scandir(f"{root}/rejects")])
    assert rejects.count() == click_reports.click_rejects(spark, folder).count()
    # The same records once more, to a job that goes on from its checkpoint.
    assert rows_of_spark(stream_reports.stream_run_metrics(spark, folder, root)) == cells


def test_a_counter_job_run_again_adds_nothing(spark):
    folder, root = tables_dir("odd"), tempfile.mkdtemp(prefix="counters-", dir="/tmp")
    first = rows_of_spark(store_reports.channel_freshness_counters(spark, folder, root))
    assert rows_of_spark(store_reports.channel_freshness_counters(spark, folder, root)) == first
    rejects = spark.read.parquet(f"{root}/rejects/v=0")
    assert rows_of_spark(rejects.groupBy("reason").agg(F.count("*"))) == rows_of_spark(
        click_reports.click_rejects(spark, folder).groupBy("reason").agg(F.count("*")))
