"""Counter cells, keyed upserts, versioned stores and replayed micro-batches."""

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from tallyho.operators import counters, keyed
from tallyho.sources.store import VersionedTable
from tallyho.sources.tables import STORED_COUNTERS, VISITOR_STATE

from compare import rows_of_spark


def test_cell_value_reads_integers_blanks_and_junk(spark):
    texts = [(" 12 ",), ("",), ("   ",), ("abc",), ("-5",), ("99999999999999999999999",),
             ("1.5",), (None,)]
    df = spark.createDataFrame(texts, "t STRING")
    got = [r[0] for r in df.select(counters.cell_value(F.col("t"))).collect()]
    assert got == [12, 0, 0, None, -5, None, None, None]


def test_current_cells_take_latest_version(spark):
    t0 = datetime.datetime(2026, 3, 1, 10, 0, 0)
    t1 = datetime.datetime(2026, 3, 1, 11, 0, 0)
    rows = [("channel", "1:2026030110", "pv", "5", t0),
            ("channel", "1:2026030110", "pv", " 7", t1),
            ("channel", "1:2026030110", "pv", " 7", t1),   # a copy of the same version
            ("channel", "1:2026030110", "uv", "x", t1),
            ("device", "20260301100000", "networkCount", "", t0)]
    df = spark.createDataFrame(rows, STORED_COUNTERS)
    got = rows_of_spark(counters.current_cells(df).select(*counters.CELL_KEY, "value"))
    assert got == sorted([("channel", "1:2026030110", "pv", 7),
                          ("channel", "1:2026030110", "uv", None),
                          ("device", "20260301100000", "networkCount", 0)], key=repr)


def test_split_channel_key_at_last_colon(spark):
    df = spark.createDataFrame([("a:b:2026030110",), ("7:202603",), ("nocolon",)], "row_key STRING")
    got = rows_of_spark(counters.split_channel_key(df))
    assert got == sorted([("a:b", "hour", "2026030110"), ("7", "month", "202603"),
                          (None, None, None)], key=repr)


def test_add_counts_keeps_both_sides(spark):
    stored = spark.createDataFrame([("1", 3), ("2", 4), (None, 1)], "k STRING, n BIGINT")
    deltas = spark.createDataFrame([("2", 10), ("3", 1), (None, 2)], "k STRING, n BIGINT")
    got = rows_of_spark(counters.add_counts(stored, deltas, ["k"], ["n"]))
    assert got == sorted([("1", 3), ("2", 14), ("3", 1), (None, 3)], key=repr)


def test_upsert_overwrites_only_supplied_columns(spark):
    table = spark.createDataFrame([("u1", "100", "200"), ("u2", "", None), ("u3", "1", "2")],
                                  VISITOR_STATE)
    updates = spark.createDataFrame([("u1", None, "300"), ("u2", None, "50"), ("u4", "7", "9")],
                                    VISITOR_STATE)
    got = rows_of_spark(keyed.upsert_columns(table, updates, "user_id"))
    assert got == sorted([("u1", "100", "300"), ("u2", "", "50"), ("u3", "1", "2"),
                          ("u4", "7", "9")], key=repr)


def test_lookup_gives_null_on_miss(spark):
    table = spark.createDataFrame([("u1", "1", " "), ("u2", "1", None)], VISITOR_STATE)
    keys = spark.createDataFrame([("u1",), ("u1",), ("u2",), ("u9",)], "user_id STRING")
    got = rows_of_spark(keyed.lookup(table, keys, "user_id", ["last_visit_time"]))
    assert got == sorted([("u1", " "), ("u2", None), ("u9", None)], key=repr)


def test_versioned_table_commits_each_batch_once(spark):
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "k STRING, n BIGINT")

    def fold(prev):
        return batch if prev is None else counters.add_counts(prev, batch, ["k"], ["n"])

    store.apply(0, fold)
    store.apply(1, fold)
    store.apply(1, fold)          # replayed batch: already committed
    assert store.versions() == [0, 1]
    assert rows_of_spark(store.current()) == [("a", 4), ("b", 2)]


def test_replayed_poll_batches_keep_the_earliest_copy(spark):
    from tallyho.streaming import sources
    fresh = sources.FreshRecords(spark, tempfile.mkdtemp(prefix="polls-", dir="/tmp"),
                                 ["log_file", "log_offset"], "batch_id")
    polled = lambda *rows: spark.createDataFrame(rows, "log_file string, log_offset long, batch_id long, line string")
    first = polled(("a", 1, 9, "late"), ("a", 1, 2, "early"), ("a", 2, 2, "x"))
    second = polled(("a", 1, 10, "again"), ("a", 3, 10, "y"))
    taken = lambda batch, n: sorted(row.line for row in fresh.of(batch, n).collect())
    assert [taken(first, 0), taken(second, 1), taken(second, 1)] == [["early", "x"], ["y"], ["y"]]


def test_bad_click_records_are_rejected_and_the_rest_goes_on(spark):
    # Made-up records: single quotes, a count with a line break, and a time beyond all calendars.
    from tallyho.operators import clicks
    lines = ["{'count':1,'message':'{}','timeStamp':1}", '{"count":"1\\n","message":"{}","timeStamp":1}',
             '{"count":1,"message":"{}","timeStamp":9223372036854775807}', '{"count":1,"message":"{}","timeStamp":1}']
    records = spark.createDataFrame([(0, i, line) for i, line in enumerate(lines)],
                                    "topic_partition int, record_offset long, line string")
    reasons = {row.record_offset: row.reason for row in clicks.decode_records(records).collect()}
    assert reasons == {0: "bad_json", 1: "bad_count", 2: "bad_timestamp", 3: "missing_click_field"}
