"""The streaming jobs run over a folder of tables, as a backfill.

Each function adds the input table to a topic archive in arrival order, in several parts
of one micro-batch each, runs the streaming job over every part as it comes, and returns the job's final output read back from its store. With the ``root`` folder of an earlier
call, a job goes on where that one stopped: records that it has counted change nothing. The jobs are
those of :mod:`tallyho.streaming.jobs`; pointed at a Kafka topic instead of the
archive they run unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binlog as bl
from ..operators import changes as ch
from ..operators import clicks as ck
from ..operators import journeys, visits
from ..session import job_folder, use_utc
from ..sources.store import VersionedTable
from ..sources.tables import read_table
from ..streaming import jobs
from ..streaming.sources import FreshRecords, arrival_ranges, read_stream
from . import change_reports, store_reports
from .store_reports import arrival_days, on_day

# Micro-batches a backfill is cut into.
BATCHES = 4


def _run(spark: SparkSession, tables_dir: str, table: str, handler: jobs.Handler, root: str,
         prepared: Callable[[DataFrame], DataFrame] = lambda stream: stream, arrival: str = "record_ts",
         position: list[str] = ck.POSITION, earliest: str | None = None) -> None:
    """Run a streaming job over a table; each range of ``arrival`` is added to the archive and then read as one batch."""
    use_utc(spark)
    folder = f"{root}/source"
    job = jobs.once_each(FreshRecords(spark, f"{root}/positions", position, earliest), handler)
    for records in arrival_ranges(read_table(spark, tables_dir, table), arrival, BATCHES):
        records.write.mode("append").parquet(folder)
        stream = read_stream(spark, folder, table, max_files_per_trigger=None)
        jobs.run(prepared(stream), job, f"{root}/checkpoint")


def _run_clicks(spark: SparkSession, tables_dir: str, handler: jobs.Handler, root: str, **options) -> None:
    _run(spark, tables_dir, "click_lines", handler, root, **options)


def _final(store: VersionedTable) -> DataFrame:
    current = store.current()
    if current is None:
        raise RuntimeError(f"the stream committed nothing under {store.root}")
    return current


def stream_hot_channels(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_hot_channels")
    store = VersionedTable(spark, f"{root}/totals")
    _run_clicks(spark, tables_dir, jobs.hot_channel_handler(store), root)
    return _final(store)


def stream_hot_channel_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_hot_channel_windows")
    store = VersionedTable(spark, f"{root}/windows")
    _run_clicks(spark, tables_dir, jobs.window_handler(store, "channel_id", 3, "clicks"), root)
    return _final(store).select("window_start", "window_end", "channel_id", "clicks")


def stream_processing_time_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Click weight per channel in 3-second windows of the clock that the job runs on.

    All clicks of a micro-batch have the time at which Spark planned it. The checkpoint keeps that
    time, so a replayed batch falls into the same window.
    """
    root = root or job_folder(spark, "stream_processing_time_windows")
    store = VersionedTable(spark, f"{root}/windows")
    _run_clicks(spark, tables_dir, jobs.window_handler(store, "channel_id", 3, "clicks", "processed_at"), root,
                prepared=lambda stream: stream.withColumn("processed_at", F.current_timestamp()))
    return _final(store).select("window_start", "window_end", "channel_id", "clicks")


def stream_run_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The whole click job: six metrics from one read of the stream, each in its own store.

    Visits are flagged once per micro-batch and shared. Rejected records and the visitor
    profiles have stores of their own.
    """
    root = root or job_folder(spark, "stream_run_metrics")
    flags = _arrival_flags(spark, tables_dir, root)
    store = lambda name, keep=3: VersionedTable(spark, f"{root}/{name}", keep)
    metrics = store_reports.click_metrics(spark, tables_dir)
    sinks = [jobs.fold_counts(store(name), metric.keys, metric.measures, metric.deltas, metric.seed)
             for name, metric in metrics.items()]

    def count(flagged: DataFrame, batch_id: int) -> None:
        rows = flagged.withColumn("views", F.lit(1))
        for sink in sinks:
            sink(rows, batch_id)

    columns = ["channel_id", "weight", "network", "browser"]
    handler = jobs.together(jobs.reject_handler(store("rejects", None)),
                            jobs.profile_handler(store("profiles"), store_reports.profile_seed(spark, tables_dir)),
                            jobs.flag_handler(flags, columns, count),
                            columns=["user_id", "event_time", "record_ts", *columns])
    _run_clicks(spark, tables_dir, handler, root)
    cells = [_final(store(name)).select(
        F.lit(name).alias("metric"), F.concat_ws(":", *metric.keys).alias("row_key"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                           for m in metric.measures])))
        for name, metric in metrics.items()]
    return reduce(DataFrame.unionByName, cells)


def stream_network_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_network_windows")
    store = VersionedTable(spark, f"{root}/windows")
    _run_clicks(spark, tables_dir, jobs.window_handler(store, "network", 1, "visits"), root)
    return _final(store).select("window_start", "network", "visits")


def _arrival_flags(spark: SparkSession, tables_dir: str, root: str) -> jobs.ArrivalFlags:
    profiles = visits.known_profiles(read_table(spark, tables_dir, "visitor_state"))
    return jobs.ArrivalFlags(spark, f"{root}/flags", profiles)


def stream_flag_visits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_flag_visits")
    flags = _arrival_flags(spark, tables_dir, root)
    _run_clicks(spark, tables_dir, jobs.flag_handler(flags, []), root)
    return flags.all_flags().select("topic_partition", "record_offset", "user_id",
                                    *visits.FLAG_COLUMNS)


def stream_channel_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_channel_report")
    flags = _arrival_flags(spark, tables_dir, root)
    store = VersionedTable(spark, f"{root}/report")
    columns = ["channel_id", "weight"]
    handler = jobs.together(jobs.flag_handler(flags, columns, jobs.channel_report_sink(store)),
                            columns=["user_id", "event_time", "record_ts", *columns])
    _run_clicks(spark, tables_dir, handler, root)
    return _final(store).select(
        "row_key", "channel_id", "grain", "period", "pv", "uv", "new_users", "old_users",
        "region_pv", "region_uv", "region_new", "region_old")


def stream_device_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_device_report")
    flags = _arrival_flags(spark, tables_dir, root)
    store = VersionedTable(spark, f"{root}/report")
    handler = jobs.together(jobs.flag_handler(flags, [], jobs.device_report_sink(store)),
                            columns=["user_id", "event_time", "record_ts"])
    _run_clicks(spark, tables_dir, handler, root)
    return _final(store)


def stream_visitor_profiles(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_visitor_profiles")
    store = VersionedTable(spark, f"{root}/profiles")
    handler = jobs.profile_handler(store, store_reports.profile_seed(spark, tables_dir))
    _run_clicks(spark, tables_dir, handler, root)
    return _final(store)


def _replica_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = ch.stored_base(read_table(spark, tables_dir, "replica_cells"))
    keys = ["table_name", "row_key"]
    empty = base.limit(0).select(*keys, F.col("cell_pos.pos").alias("deleted_at"))
    return jobs.replica_state(base, empty)


def stream_visitor_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each visitor's clicks as sessions, kept current from the click stream."""
    root = root or job_folder(spark, "stream_visitor_sessions")
    store = VersionedTable(spark, f"{root}/sessions")
    _run_clicks(spark, tables_dir, jobs.session_handler(store), root)
    return journeys.session_rows(_final(store))


def stream_click_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive the click topic in a folder per day below ``root``; returns the unbroken runs of offsets it holds."""
    root = root or job_folder(spark, "stream_click_archive")
    ledger = VersionedTable(spark, f"{root}/ledger")
    _run_clicks(spark, tables_dir, jobs.archive_handler(f"{root}/archive", ledger), root)
    return _final(ledger).select(
        "part.day", "part.topic_partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"),
        (F.col("last") - F.col("first") + 1).alias("records"))


def stream_replica(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_replica")
    store = VersionedTable(spark, f"{root}/replica")
    rejects = VersionedTable(spark, f"{root}/rejects", keep=None)
    handler = jobs.replica_handler(store, _replica_seed(spark, tables_dir), rejects,
                                   change_reports.topic_position())
    _run(spark, tables_dir, "change_lines", handler, root)
    cells, _ = jobs.split_replica_state(_final(store))
    return cells.select(*change_reports.REPLICA_COLUMNS)


def tap_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "tap_changes")
    store = VersionedTable(spark, f"{root}/printed", keep=None)
    _run(spark, tables_dir, "change_lines", jobs.tap_handler(store), root)
    return store.read_all()


def stream_capture_binlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_folder(spark, "stream_capture_binlog")
    store = VersionedTable(spark, f"{root}/lines", keep=None)
    _run(spark, tables_dir, "binlog_entries", jobs.capture_handler(store), root, prepared=jobs.captured_images,
         arrival="entry_seq", position=bl.LOG_ROW, earliest="batch_id")
    return store.read_all()


def replica_incremental(spark: SparkSession, tables_dir: str,
                        root: str | None = None) -> DataFrame:
    """Apply the change log one UTC day of arrival at a time onto the stored replica.

    Each day's replica, with every cell's log position and every key's last delete, is
    committed before the next day; the state after the last day is returned.
    """
    use_utc(spark)
    store = VersionedTable(spark, root or job_folder(spark, "replica_incremental"))
    lines = change_reports.change_lines(spark, tables_dir)
    days = arrival_days(lines)
    seed = _replica_seed(spark, tables_dir)
    position = change_reports.topic_position()
    state = seed
    for n, day in enumerate(days):
        keyed = ch.with_row_keys(ch.decode_changes(on_day(lines, day), keep_arrival=True))
        state = store.apply(n, lambda prev, keyed=keyed, base=state: jobs.fold_changes(
            prev if prev is not None else base, keyed, position))
    cells, _ = jobs.split_replica_state(state)
    return cells.select(*change_reports.REPLICA_COLUMNS)
