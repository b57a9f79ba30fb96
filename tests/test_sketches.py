"""Estimates held against exact answers over the same clicks."""

import bisect
import collections
import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from tallyho.operators import sketches
from tallyho.plans import click_reports, journey_reports

from conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_channel_uv_estimates_are_close(spark, scale):
    folder = tables_dir(scale)
    estimates = click_reports.approx_channel_uv(spark, folder)
    clicks = click_reports.valid_clicks(spark, folder, ["user_id", "channel_id", "event_time"])
    exact = (clicks.groupBy("channel_id", F.date_format("event_time", "yyyyMMdd").alias("day"))
             .agg(F.countDistinct("user_id").alias("exact")))
    joined = exact.join(estimates, ["channel_id", "day"], "full").collect()
    assert all(r["exact"] is not None and r["uv_estimate"] is not None for r in joined)
    assert all(r["uv_estimate"] >= 1 for r in joined)
    close = sum(abs(r["uv_estimate"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert close >= 0.95 * len(joined)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_channels_within_bound(spark, scale):
    folder = tables_dir(scale)
    top = click_reports.approx_top_channels(spark, folder).collect()
    exact = {r["channel_id"]: r["clicks"] for r in click_reports.hot_channels(spark, folder).collect()}
    total = sum(v for v in exact.values() if v > 0)
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["clicks_estimate"] - exact[r["channel_id"]]) <= 0.001 * total
    named = {r["channel_id"] for r in top}
    for channel, weight in exact.items():
        if weight > tenth + 0.001 * total:
            assert channel in named


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returning_visitors_are_close_to_exact(spark, scale):
    folder = tables_dir(scale)
    visitors = collections.defaultdict(set)
    for row in (click_reports.valid_clicks(spark, folder, ["user_id", "channel_id", "event_time"])
                .select("channel_id", F.date_format("event_time", "yyyyMMdd").alias("day"), "user_id").collect()):
        visitors[row.channel_id, row.day].add(row.user_id)
    days = collections.defaultdict(list)
    for channel, day in sorted(visitors):
        days[channel].append(day)
    got = {tuple(row[:3]): row[3:] for row in journey_reports.returning_visitors_between_days(spark, folder).collect()}
    assert set(got) == {(channel, a, b) for channel, all_ in days.items() for a, b in itertools.combinations(all_, 2)}
    for (channel, a, b), (either, both) in got.items():
        # Groups this small are exact.
        assert either == len(visitors[channel, a] | visitors[channel, b])
        assert both == len(visitors[channel, a] & visitors[channel, b])


def test_returning_visitors_of_busy_days(spark):
    # Made-up visitors: 60,000 on each of three days, of whom a part come again; one id is empty.
    clicks = spark.range(180000).select(
        F.lit("7").alias("channel_id"), F.timestamp_seconds(F.floor(F.col("id") / 60000) * 86400).alias("event_time"),
        F.when(F.col("id") == 0, "").otherwise((F.col("id") % 60000 + F.floor(F.col("id") / 60000) * 20000)
                                               .cast("string")).alias("user_id"))
    rows = sketches.returning_visitors(sketches.visitor_summaries(clicks)).collect()
    exact = {("19700101", "19700102"): (80000, 40000), ("19700102", "19700103"): (80000, 40000),
             ("19700101", "19700103"): (100000, 20000)}
    assert {(r.day_a, r.day_b) for r in rows} == set(exact)
    for row in rows:
        either, both = exact[row.day_a, row.day_b]
        assert abs(row.visitors_either - either) <= 0.05 * either
        assert abs(row.visitors_both - both) <= 0.05 * either


def check_lateness(rows, lateness):
    """``lateness`` maps each group to all its values; every delay is one of them at the right rank."""
    assert {row.topic_partition for row in rows} == set(lateness)
    assert len(rows) == 5 * len(lateness)
    for row in rows:
        values = sorted(lateness[row.topic_partition])
        assert row.clicks == len(values) and row.delay_ms in values
        assert bisect.bisect_right(values, row.delay_ms) >= (row.share - 0.001) * len(values)
        assert bisect.bisect_left(values, row.delay_ms) <= (row.share + 0.001) * len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lateness_profile_is_within_its_rank_error(spark, scale):
    folder, lateness, newest = tables_dir(scale), collections.defaultdict(list), {}
    clicks = click_reports.valid_clicks(spark, folder, ["event_time"])
    for row in clicks.orderBy("topic_partition", "record_offset").collect():
        newest[row.topic_partition] = max(newest.get(row.topic_partition, row.event_time), row.event_time)
        late = (newest[row.topic_partition] - row.event_time) // datetime.timedelta(milliseconds=1)
        lateness[row.topic_partition].append(late)
        lateness[None].append(late)
    check_lateness(click_reports.click_lateness_profile(spark, folder).collect(), lateness)


def test_lateness_of_more_clicks_than_a_sketch_holds(spark):
    late = F.pmod(F.xxhash64("id"), F.lit(1000003))
    timed = spark.range(300000).select(
        (F.col("id") % 3).cast("int").alias("topic_partition"), F.timestamp_millis(F.lit(0)).alias("event_time"),
        F.timestamp_millis(late).alias("stream_time"))
    lateness = collections.defaultdict(list)
    for row in timed.select("topic_partition", F.unix_millis("stream_time").alias("late")).collect():
        lateness[row.topic_partition].append(row.late)
        lateness[None].append(row.late)
    check_lateness(sketches.lateness_profile(timed, [0.5, 0.9, 0.95, 0.99, 0.999]).collect(), lateness)


def test_lateness_of_nothing(spark):
    empty = spark.createDataFrame([], "topic_partition int, event_time timestamp, stream_time timestamp")
    assert sketches.lateness_profile(empty, [0.5]).collect() == []
