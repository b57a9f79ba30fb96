"""Tables replayed in batches: whole, in order, by many tasks, and moving only what a batch changes."""

import json

import pytest
from pyspark.sql import functions as F

from tallyho.operators import changes
from tallyho.operators.clicks import CLICK_FIELDS
from tallyho.plans import stream_reports
from tallyho.sources.tables import CLICK_LINES
from tallyho.streaming.sources import arrival_ranges

from conftest import tables_dir
from test_written_folders import new_folder


def test_ranges_of_arrival_are_whole_and_keep_their_partitions(spark):
    records = (spark.range(0, 4000, 1, 6).select("id", F.when(F.col("id") % 100 > 0, F.timestamp_seconds(
        F.col("id") * 7919 % 4000)).alias("record_ts")))
    ranges = [part.withColumn("task", F.spark_partition_id()).collect() for part in arrival_ranges(records, "record_ts", 4)]
    assert sorted(row.id for rows in ranges for row in rows) == list(range(4000))
    assert all(800 < len(rows) < 1200 and len({row.task for row in rows}) == 6 for rows in ranges)
    times = [[row.record_ts for row in rows if row.record_ts] for rows in ranges]
    assert all(max(earlier) < min(later) for earlier, later in zip(times, times[1:]))
    assert [part.count() for part in arrival_ranges(records.limit(0), "record_ts", 4)] == [0] * 4


def test_a_backfill_is_staged_by_many_tasks_in_four_batches(spark):
    tables, root = new_folder(), new_folder()
    lines = spark.read.parquet(f"{tables_dir('odd')}/click_lines.parquet")
    lines.repartition(8).write.parquet(f"{tables}/click_lines.parquet")
    stream_reports.stream_click_archive(spark, tables, root)
    staged = spark.read.parquet(f"{root}/source")
    assert staged.count() == lines.count() and len(staged.inputFiles()) > 4
    assert spark.read.parquet(f"{root}/archive").select("batch").distinct().count() == 4


@pytest.mark.parametrize("report,measure,value", [(stream_reports.stream_channel_report, "pv", 2),
                                                  (stream_reports.stream_device_report, "network_count", 1)])
def test_a_report_reads_and_decodes_a_batch_once(spark, monkeypatch, report, measure, value):
    # Made-up records: one click delivered twice, one without a user, and one without text.
    read = spark.sparkContext.accumulator(0)

    def count(line):
        read.add(1)
        return line

    click = dict.fromkeys((field for field, _ in CLICK_FIELDS), "7")
    line = lambda fields: json.dumps({"count": 2, "timeStamp": 1, "message": json.dumps(fields)})
    lines = [(0, line(click)), (0, line(click)), (1, line(click | {"userID": None})), (2, None)]
    batch = (spark.createDataFrame([(0, offset, None, text) for offset, text in lines], CLICK_LINES)
             .withColumn("line", F.udf(count, "string").asNondeterministic()("line")))
    monkeypatch.setattr(stream_reports, "_run_clicks", lambda spark, tables, handler, root: handler(batch, 0))
    rows = report(spark, tables_dir("odd")).collect()
    assert rows and {row[measure] for row in rows} == {value}
    assert read.value == len(lines)
