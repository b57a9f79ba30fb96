"""Batches named by the offsets they hold: totals go on from call to call, and nothing counts twice."""

import datetime
import json
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyho.operators import changes, clicks, visits
from tallyho.plans import click_reports, store_reports, stream_reports
from tallyho.sources.ledger import OffsetLedger
from tallyho.sources.tables import CLICK_LINES, SCHEMAS

from compare import rows_of_spark
from conftest import tables_dir

POSITION = "topic_partition int, record_offset long"


def folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


def test_ledger_takes_each_offset_once_and_stays_small(spark):
    draw, seen = random.Random(3), set()
    ledger = OffsetLedger(spark, folder("ledger"), ["topic_partition", "record_offset"])
    for version in range(6):
        rows = {(draw.randrange(2), 65_500 + draw.randrange(80)) for _ in range(60)}
        batch = spark.createDataFrame(sorted(rows), POSITION)
        for _ in range(2):  # a replay gets the same records
            assert {tuple(row) for row in ledger.take(batch, version).collect()} == rows - seen
        seen |= rows
    runs = sum((part, offset - 1) not in seen for part, offset in seen)
    assert ledger.ranges.current().count() == runs
    everything = spark.range(65_000, 66_000).selectExpr("int(id % 2) as topic_partition", "id as record_offset")
    ledger.take(everything.union(everything.selectExpr("1 - topic_partition", "record_offset")), 6)
    assert ledger.ranges.current().count() == 2


def write_tables(spark, path, lines):
    """Made-up clicks (offset, day of March, user) and otherwise empty tables."""
    rows = []
    for offset, day, user in lines:
        time = datetime.datetime(2026, 3, day, 12, tzinfo=datetime.timezone.utc)
        click = dict.fromkeys((field for field, _ in clicks.CLICK_FIELDS), "1") | {"userID": user, "channelID": "7"}
        envelope = {"count": 1, "timeStamp": int(time.timestamp() * 1000), "message": json.dumps(click)}
        rows.append((0, offset, time, json.dumps(envelope)))
    spark.createDataFrame(rows, CLICK_LINES).write.mode("overwrite").parquet(f"{path}/click_lines.parquet")
    for name in ("visitor_state", "stored_counters"):
        spark.createDataFrame([], SCHEMAS[name]).write.mode("overwrite").parquet(f"{path}/{name}.parquet")


def test_counters_go_on_from_day_to_day(spark):
    path, pv_root, fresh_root, hot_root = (folder(name) for name in ("days", "pv", "fresh", "hot"))
    first, second = [(0, 1, "a"), (1, 1, "b")], [(1, 1, "b"), (2, 2, "a"), (3, 2, "c"), (4, 2, "c")]

    def counted():
        views = {row.period: (row.pv, row.uv) for row in
                 store_reports.channel_pv_uv_counters(spark, path, pv_root).collect()}
        fresh = {row.period: (row.new_users, row.old_users) for row in
                 store_reports.channel_freshness_counters(spark, path, fresh_root).collect()}
        return views["202603"], fresh["202603"], fresh.get("20260302"), \
            store_reports.hot_channel_counters(spark, path, hot_root).first().clicks

    write_tables(spark, path, first)
    assert counted() == ((2, 2), (2, 0), None, 2)
    write_tables(spark, path, second)
    for _ in range(2):  # the second call finds nothing new
        assert counted() == ((5, 3), (3, 0), (1, 1), 5)


def test_batch_cut_off_before_its_totals_is_counted_once(spark):
    path, root = folder("cut"), folder("cut-root")
    write_tables(spark, path, [(0, 1, "a"), (1, 1, "b")])
    store_reports.hot_channel_counters(spark, path, root)
    shutil.rmtree(f"{root}/totals")  # as if the job had stopped before its last write
    write_tables(spark, path, [(0, 1, "a"), (1, 1, "b"), (2, 2, "a")])
    assert store_reports.hot_channel_counters(spark, path, root).first().clicks == 3


def test_ingest_delivers_later_requests(spark):
    path, root = folder("posted"), folder("ingest")
    posted = spark.read.parquet(f"{tables_dir('odd')}/posted_clicks.parquet")
    for part in (posted.where("request_id % 3 = 0"), posted):
        part.write.mode("overwrite").parquet(f"{path}/posted_clicks.parquet")
        got = store_reports.ingest_clicks(spark, path, root)
        assert rows_of_spark(got) == rows_of_spark(clicks.publish_clicks(part))


@pytest.mark.parametrize("job,batch", [(stream_reports.stream_hot_channels, click_reports.hot_channels),
                                       (stream_reports.stream_visitor_profiles, click_reports.visitor_profiles)])
def test_stream_resumes_in_its_folder(spark, job, batch):
    path, root = folder("stream"), folder("stream-root")
    lines = spark.read.parquet(f"{tables_dir('odd')}/click_lines.parquet")
    state = spark.read.parquet(f"{tables_dir('odd')}/visitor_state.parquet")
    state.write.parquet(f"{path}/visitor_state.parquet")
    for part in (lines.where("topic_partition = 0"), lines):
        part.write.mode("overwrite").parquet(f"{path}/click_lines.parquet")
        got = job(spark, path, root)
    assert rows_of_spark(got) == rows_of_spark(batch(spark, path))


def test_text_after_a_record_and_impossible_times(spark):
    # Made-up records that a lenient parser would accept.
    good = '{"count":1,"message":"{}","timeStamp":1}'
    lines = [good, f"{good} xyz", f"{good},{good}", f" {good}\n"]
    records = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)], f"{POSITION}, line string")
    rows = {row.record_offset: row.reason for row in clicks.decode_records(records).collect()}
    assert rows == {0: "missing_click_field", 1: "bad_json", 2: "bad_json", 3: "missing_click_field"}
    bodies = ['{"userID":5}', "{'userID':5}", '{"userID":5} xyz', "[1]", None]
    keys = spark.createDataFrame([(body,) for body in bodies], "body string").select(clicks.body_user_key(F.col("body")))
    assert [row[0] for row in keys.collect()] == ["5", None, None, None, None]
    change = "mysql-bin.000001#CS#5#CS#mall#CS#commodity#CS#INSERT#CS#[[a, 1, true]]"
    changed = spark.createDataFrame([(0, 0, f"{change}7"), (0, 1, f"{change}\n")], f"{POSITION}, line string")
    assert {row.record_offset: row.reason for row in changes.decode_change_records(changed).collect()} == {0: None, 1: "bad_cells"}
    state = spark.createDataFrame([("a", "9223372036854775807", "1"), ("b", "5", "9223372036854775807")],
                                  SCHEMAS["visitor_state"])
    assert [row.user_id for row in visits.known_profiles(state).collect()] == ["b"]
