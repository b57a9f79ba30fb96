"""The jobs leave what they return on shared storage, and a later call goes on from it."""

import collections
import os
import pathlib
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyho.operators import binlog, changes
from tallyho.plans import change_reports, click_reports
from tallyho.sources.store import VersionedTable
from tallyho.sources.tables import CHANGE_LINES

from compare import rows_of_spark
from conftest import tables_dir


def new_folder():
    return tempfile.mkdtemp(prefix="written-", dir="/tmp")


def test_written_tables_hold_what_the_jobs_return(spark):
    folder = tables_dir("odd")
    for job, name in [(change_reports.capture_binlog, "lines"), (change_reports.replicate_binlog, "cells"),
                      (click_reports.visitor_profiles, "profiles")]:
        root = new_folder()
        returned = rows_of_spark(job(spark, folder, root))
        assert returned and rows_of_spark(spark.read.parquet(f"{root}/{name}/v=1")) == returned


def test_routed_changes_have_a_folder_per_table(spark):
    folder, root = tables_dir("odd"), new_folder()
    routed = change_reports.route_changes(spark, folder, root)
    expected = changes.route_changes(change_reports.decode_changes(spark, folder))
    assert rows_of_spark(routed) == rows_of_spark(expected)
    for table in ("commodity", "shopCartAnalysis"):
        part = spark.read.parquet(f"{root}/routed/v=1/table={table}")
        assert rows_of_spark(part) == rows_of_spark(expected.where(F.col("target") == table))


def test_published_records_of_a_key_share_a_partition(spark):
    folder, root = tables_dir("odd"), new_folder()
    assert click_reports.publish_clicks(spark, folder, root).count() == pq.read_table(
        f"{folder}/posted_clicks.parquet").num_rows
    clicks = spark.read.parquet(f"{root}/topic/v=1").where("record_key is not null")
    assert clicks.groupBy("record_key").agg(F.count_distinct("topic_partition").alias("n")).where("n > 1").isEmpty()

    root = new_folder()
    returned = change_reports.publish_changes(spark, folder, root)
    assert rows_of_spark(returned) == rows_of_spark(binlog.publish_changes(
        change_reports.binlog_entries(spark, folder)))
    places, offsets = collections.defaultdict(list), collections.defaultdict(list)
    for r in spark.read.parquet(f"{root}/topic/v=1").orderBy("topic_partition", "record_offset").collect():
        places[r.record_key].append((r.topic_partition, r.log_file, r.log_offset, r.row_index))
        offsets[r.topic_partition].append(r.record_offset)
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(len({p[0] for p in found}) == 1 and found == sorted(found) for found in places.values())


def test_a_replica_goes_on_from_its_last_state(spark):
    # Made-up changes: the second batch brings a late change of a deleted row and no longer holds its delete.
    line = lambda offset, op, key, value: (f"f1#CS#{offset}#CS#mall#CS#commodity#CS#{op}#CS#"
                                           f"[[commodityId, {key}, true], [activityPrice, {value}, true]]1")
    stored = spark.read.parquet(f"{tables_dir('odd')}/replica_cells.parquet").limit(0)
    first = [line(1, "INSERT", 1, "5"), line(3, "DELETE", 1, "5"), line(4, "INSERT", 2, "7"), "cut#CS#off"]
    second = [line(2, "UPDATE", 1, "6"), line(5, "UPDATE", 2, "8"), line(4, "INSERT", 2, "7")]
    root, results = new_folder(), []
    for start, lines in ((0, first), (10, second)):
        tables = new_folder()
        stored.write.parquet(f"{tables}/replica_cells.parquet")
        (spark.createDataFrame([(0, start + n, None, "key", text) for n, text in enumerate(lines)], CHANGE_LINES)
         .write.parquet(f"{tables}/change_lines.parquet"))
        results.append(rows_of_spark(change_reports.replicate_tables(spark, tables, root)))
    row = lambda price: [("commodity", "mall_commodity:2", "activityPrice", price),
                         ("commodity", "mall_commodity:2", "commodityId", "2")]
    assert results == [row("7"), row("8")]
    assert [r.reason for r in spark.read.parquet(f"{root}/rejects/v=1").collect()] == ["too_few_fields"]
    assert rows_of_spark(change_reports.replicate_tables(spark, tables, root)) == row("8")


def test_replicas_equal_those_that_are_not_written(spark):
    folder = tables_dir("odd")
    assert rows_of_spark(change_reports.replicate_tables(spark, folder)) == rows_of_spark(
        change_reports.current_replica(spark, folder))


PRINTING_JOB = """
import sys
from pyspark.sql import SparkSession
from tallyho.sources.store import VersionedTable
from tallyho.sources.tables import CHANGE_LINES
from tallyho.streaming import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
# Made-up change line.
batch = spark.createDataFrame([(0, 1, None, "key", "f1#CS#7#CS#mall#CS#commodity#CS#DELETE#CS#[[a, shown, false]]1"),
                               (0, 2, None, "key", "cut off")], CHANGE_LINES)
DataFrame = type(batch)
DataFrame.collect = DataFrame.toLocalIterator = None  # no rows may pass through the driver
jobs.tap_handler(VersionedTable(spark, sys.argv[1]))(batch, 0)
spark.stop()
"""


def test_rows_deleted_in_the_log_leave_the_store(spark):
    folder = tables_dir("odd")
    deleted = {(c.table_name, c.row_key) for c in change_reports.keyed_changes(spark, folder).collect()
               if c.op == "DELETE"}
    stored = spark.read.parquet(f"{folder}/replica_cells.parquet")
    kept = change_reports.delete_keys(spark, folder)
    assert rows_of_spark(kept) == [row for row in rows_of_spark(stored) if row[:2] not in deleted]
