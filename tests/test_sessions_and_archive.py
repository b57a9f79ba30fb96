"""Sessions and the topic archive, built in several runs, against plain models of the whole topic."""

import collections
import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyho.operators import journeys
from tallyho.plans import click_reports, stream_reports
from tallyho.sources.tables import read_table

from compare import norm, rows_of_spark
from conftest import tables_dir

HALF_HOUR = datetime.timedelta(minutes=30)


def new_folder():
    return tempfile.mkdtemp(prefix="sessions-", dir="/tmp")


@pytest.fixture(scope="module")
def part_of_odd(spark):
    """The odd click topic with a third of its records missing, which leaves gaps everywhere."""
    folder = new_folder()
    lines = read_table(spark, tables_dir("odd"), "click_lines")
    lines.where(F.xxhash64("record_offset") % 3 != 0).write.parquet(f"{folder}/click_lines.parquet")
    return folder


def model_sessions(clicks):
    users = collections.defaultdict(list)
    for c in clicks:
        users[c.user_id].append(c)
    rows = []
    for user, made in users.items():
        made.sort(key=lambda c: (c.event_time, c.topic_partition, c.record_offset))
        sessions = [[made[0]]]
        for before, click in zip(made, made[1:]):
            if click.event_time - before.event_time > HALF_HOUR:
                sessions.append([])
            sessions[-1].append(click)
        rows += [norm((user, s[0].event_time, s[-1].event_time, len(s), len({c.channel_id for c in s}),
                       s[0].channel_id, s[-1].channel_id, s[0].source)) for s in sessions]
    return sorted(rows, key=repr)


def test_sessions_grow_and_join_as_missing_clicks_arrive(spark, part_of_odd):
    root = new_folder()
    for folder in (part_of_odd, tables_dir("odd")):
        got = rows_of_spark(stream_reports.stream_visitor_sessions(spark, folder, root))
        clicks = click_reports.valid_clicks(spark, folder, ["user_id", "event_time", "channel_id", "source"])
        assert got == model_sessions(clicks.collect())


def test_thirty_minutes_apart_is_one_session(spark):
    at = lambda minutes, seconds=0: datetime.datetime(2026, 5, 1) + datetime.timedelta(minutes=minutes, seconds=seconds)
    clicks = spark.createDataFrame(
        [("1", at(10), 0, 1, "a", "ad"), ("1", at(40), 0, 2, "b", "search"), ("1", at(70, 1), 0, 3, "a", "ad"),
         ("2", at(10), 0, 9, "a", "ad"), ("2", at(10), 0, 4, "c", "mail")],
        "user_id string, event_time timestamp, topic_partition int, record_offset long, channel_id string, source string")
    rows = journeys.session_rows(journeys.joined_sessions(journeys.session_parts(clicks))).orderBy("user_id", "session_start")
    assert [tuple(r)[3:] for r in rows.collect()] == [
        (2, 2, "a", "b", "ad"), (1, 1, "a", "a", "ad"), (2, 2, "c", "a", "mail")]


def test_archive_holds_every_record_once_and_knows_its_gaps(spark, part_of_odd):
    root = new_folder()
    for folder, held_now in [(part_of_odd, part_of_odd), (tables_dir("odd"), tables_dir("odd")),
                             (part_of_odd, tables_dir("odd"))]:
        ledger = rows_of_spark(stream_reports.stream_click_archive(spark, folder, root))
        records = read_table(spark, held_now, "click_lines").dropDuplicates(["topic_partition", "record_offset"])
        day = F.date_format("record_ts", "yyyyMMdd").alias("day")
        archive = spark.read.option("basePath", f"{root}/archive").parquet(f"{root}/archive")
        assert rows_of_spark(archive.select(*records.columns, F.col("day").cast("string"))) == rows_of_spark(
            records.select("*", day))
        offsets = collections.defaultdict(set)
        for r in records.select(day, "topic_partition", "record_offset").collect():
            offsets[r.day, r.topic_partition].add(r.record_offset)
        expected = []
        for key, held in offsets.items():
            firsts = sorted(o for o in held if o - 1 not in held)
            lasts = sorted(o for o in held if o + 1 not in held)
            expected += [(*key, first, last, last - first + 1) for first, last in zip(firsts, lasts)]
        assert ledger == sorted(expected, key=repr)
