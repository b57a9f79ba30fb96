"""Counter and profile store jobs over a folder of tables.

The running jobs add one batch of clicks to what the stores already hold: visitor
profiles (``visitor_state``) decide which clicks are new or first visits, and the
counter store (``stored_counters``) holds the totals that the batch's counts are added
to. Each call of a job here counts the records of ``click_lines`` that earlier calls with the same
``root`` folder have not counted, and returns the new totals; :mod:`tallyho.streaming.jobs` runs the same
steps once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import grain_of_label
from ..operators import counters, keyed, metrics, visits
from ..operators import clicks as ck
from ..session import job_folder, use_utc
from ..sources.ledger import OffsetLedger
from ..sources.store import VersionedTable
from ..sources.tables import read_table
from . import click_reports as reports

CHANNEL_KEYS = ["channel_id", "period"]


def counter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return counters.current_cells(read_table(spark, tables_dir, "stored_counters"))


def current_counter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_cells(spark, tables_dir).select(*counters.CELL_KEY, "value", "written_at")


def stored_channel(spark: SparkSession, tables_dir: str,
                   qualifiers: dict[str, str]) -> DataFrame:
    """Stored channel counters of some qualifiers as ``channel_id, period, <measures>``."""
    wide = counters.stored_measures(counter_cells(spark, tables_dir), "channel", qualifiers)
    return counters.split_channel_key(wide).filter(F.col("period").isNotNull()).drop("grain")


class Metric(NamedTuple):
    """One counter store: its key, its measures, what it starts from and what clicks add."""

    keys: list[str]
    measures: list[str]
    seed: DataFrame | None
    deltas: Callable[[DataFrame], DataFrame]


def channel_region_totals(rows: DataFrame) -> DataFrame:
    """Region counters summed over geography: per-click sums, so no region step is needed."""
    return metrics.traffic_by(rows, ["channel_id"], {
        "region_pv": "views", "region_uv": "visitors", "region_new": "new", "region_old": "old"})


def click_metrics(spark: SparkSession, tables_dir: str) -> dict[str, Metric]:
    """The six click metrics, counted from flagged rows and added to the stored counters."""
    def channel(qualifiers: dict[str, str], report: Callable[[DataFrame], DataFrame]) -> Metric:
        return Metric(CHANNEL_KEYS, list(qualifiers), stored_channel(spark, tables_dir, qualifiers),
                      lambda rows: report(rows).select(*CHANNEL_KEYS, *qualifiers))

    def usage(dim: str) -> Metric:
        measures = ["visits", "new_users", "old_users"]
        return Metric([dim, "period"], measures, None,
                      lambda rows: metrics.usage_by(rows, dim).select(dim, "period", *measures))

    hot = counters.stored_measures(counter_cells(spark, tables_dir), "channelrealhot",
                                   counters.HOT_CHANNEL, key="channel_id")
    return {"hot_channels": Metric(["channel_id"], ["clicks"], hot, metrics.hot_channels),
            "channel_pv_uv": channel(counters.CHANNEL_PV_UV, metrics.channel_pv_uv),
            "channel_freshness": channel(counters.CHANNEL_FRESHNESS, metrics.channel_freshness),
            "channel_region": channel(counters.CHANNEL_REGION, channel_region_totals),
            "network_usage": usage("network"), "browser_usage": usage("browser")}


def add_batch(spark: SparkSession, tables_dir: str, root: str, columns: list[str],
              fold: Callable[[DataFrame | None, DataFrame], DataFrame], flagged: bool = True) -> DataFrame:
    """Add the clicks that earlier calls with this ``root`` have not counted to the stored totals.

    ``fold`` gets the totals so far (none at first) and the new clicks, and returns the new totals. With
    ``flagged``, clicks come as views and visitors, judged by the profiles that earlier batches left. The
    ledger of offsets names a batch before anything else is written and the totals end it, so a
    batch that was cut off is counted once. Records are decoded once for totals, profiles and rejects.
    """
    totals = VersionedTable(spark, f"{root}/totals")
    ledger = OffsetLedger(spark, f"{root}/offsets", ck.POSITION)
    cut_off = ledger.ranges.latest() != totals.latest()
    batch = ledger.next_batch(reports.click_lines(spark, tables_dir), totals.latest())
    if batch is None:
        return totals.current()
    result = _count_batch(spark, tables_dir, root, columns, fold, flagged, totals, *batch)
    # What arrived after a batch was cut off is a batch of its own.
    return add_batch(spark, tables_dir, root, columns, fold, flagged) if cut_off else result


def _count_batch(spark: SparkSession, tables_dir: str, root: str, columns: list[str],
                 fold: Callable[[DataFrame | None, DataFrame], DataFrame], flagged: bool, totals: VersionedTable,
                 number: int, lines: DataFrame) -> DataFrame:
    wanted = list(dict.fromkeys([*ck.POSITION, "user_id", "event_time", *columns]))
    rejected = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    records = VersionedTable(spark, f"{root}/decoded", keep=0).apply(number, lambda _: ck.decode_records(lines).select(
        *wanted, "reason", rejected).dropDuplicates(ck.POSITION))
    VersionedTable(spark, f"{root}/rejects", keep=None).apply(
        number, lambda _: records.where("reason is not null").select(*ck.POSITION, "reason", "line"))
    clicks = records.where("reason is null").select(*wanted)
    if not flagged:
        return totals.apply(number, lambda before: fold(before, clicks))
    profiles = VersionedTable(spark, f"{root}/profiles")
    last = profiles.latest(before=number)
    known = profiles.read(last) if last is not None else profile_seed(spark, tables_dir)
    profiles.apply(number, lambda _: visits.fold_profiles(known, visits.visit_span(clicks)))
    rows = visits.views_and_visitors(clicks, known.select("user_id", F.col("last_visit").alias("stored_last")))
    return totals.apply(number, lambda before: fold(before, rows))


def profile_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable stored profiles as ``user_id, first_visit, last_visit``."""
    return visits.known_profiles(read_table(spark, tables_dir, "visitor_state")).select(
        "user_id", F.col("stored_first").alias("first_visit"), F.col("stored_last").alias("last_visit"))


def adding(metric: Metric) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Adds what clicks give for a metric to its totals, which start at the metric's seed."""
    def fold(before: DataFrame | None, rows: DataFrame) -> DataFrame:
        totals, deltas = metric.seed if before is None else before, metric.deltas(rows)
        return deltas if totals is None else counters.add_counts(totals, deltas, metric.keys, metric.measures)
    return fold


def _traffic_job(spark: SparkSession, tables_dir: str, job: str, metric: str, columns: list[str],
                 root: str | None) -> DataFrame:
    """Flag visits against stored profiles and add the batch to a metric's totals."""
    return add_batch(spark, tables_dir, root or job_folder(spark, job), columns,
                     adding(click_metrics(spark, tables_dir)[metric]))


def _with_grain(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return df.select(key, grain_of_label(F.col("period")).alias("grain"), "period", *columns)


def channel_pv_uv_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Views and visitors per channel and period; the visitors' new profiles stay below ``root``."""
    totals = _traffic_job(spark, tables_dir, "channel_pv_uv_counters", "channel_pv_uv",
                          ["channel_id", "weight"], root)
    return _with_grain(totals, "channel_id", ["pv", "uv"])


def channel_freshness_counters(spark: SparkSession, tables_dir: str,
                               root: str | None = None) -> DataFrame:
    totals = _traffic_job(spark, tables_dir, "channel_freshness_counters", "channel_freshness",
                          ["channel_id"], root)
    return _with_grain(totals, "channel_id", ["new_users", "old_users"])


def channel_region_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    totals = _traffic_job(spark, tables_dir, "channel_region_counters", "channel_region",
                          ["channel_id"], root)
    return totals.select(*CHANNEL_KEYS, *counters.CHANNEL_REGION)


def device_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    base = counters.stored_measures(counter_cells(spark, tables_dir), "device", counters.DEVICE)
    device = Metric(["row_key"], list(counters.DEVICE), base, metrics.device_report)
    return add_batch(spark, tables_dir, root or job_folder(spark, "device_counters"), [], adding(device))


def network_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    totals = _traffic_job(spark, tables_dir, "network_counters", "network_usage", ["network"], root)
    return _with_grain(totals, "network", ["visits", "new_users", "old_users"])


def browser_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    totals = _traffic_job(spark, tables_dir, "browser_counters", "browser_usage", ["browser"], root)
    return _with_grain(totals, "browser", ["visits", "new_users", "old_users"])


def hot_channel_counters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stored channel totals plus the new clicks' weight per channel."""
    return add_batch(spark, tables_dir, root or job_folder(spark, "hot_channel_counters"), ["channel_id", "weight"],
                     adding(click_metrics(spark, tables_dir)["hot_channels"]), flagged=False)


def accumulate_counters(spark: SparkSession, tables_dir: str,
                        root: str | None = None) -> DataFrame:
    """All current cells plus the hot-channel counts of the new clicks."""
    base = counter_cells(spark, tables_dir).select(*counters.CELL_KEY, "value")

    def fold(before: DataFrame | None, clicks: DataFrame) -> DataFrame:
        deltas = counters.as_cells(metrics.hot_channels(clicks), "channelrealhot", counters.HOT_CHANNEL,
                                   F.col("channel_id"))
        return counters.accumulate(base if before is None else before, deltas)

    return add_batch(spark, tables_dir, root or job_folder(spark, "accumulate_counters"), ["channel_id", "weight"],
                     fold, flagged=False)


def profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = reports.valid_clicks(spark, tables_dir, ["user_id", "event_time"])
    return visits.profile_updates(clicks, read_table(spark, tables_dir, "visitor_state"))


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    state = read_table(spark, tables_dir, "visitor_state")
    return keyed.upsert_columns(state, profile_updates(spark, tables_dir), "user_id")


def lookup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    clicks = reports.valid_clicks(spark, tables_dir, ["user_id"])
    return keyed.lookup(read_table(spark, tables_dir, "visitor_state"), clicks, "user_id",
                        ["last_visit_time"])


def ingest_clicks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Deliver every posted body as a topic record, once per request.

    Records go to a folder standing in for the topic. Each carries its key, by which the topic
    chooses a partition, so they need no shuffle here, however common one key is. A call with the ``root`` of
    an earlier one delivers only the requests that came since. Returns all records delivered so far.
    """
    use_utc(spark)
    root = root or job_folder(spark, "ingest_clicks")
    delivered = VersionedTable(spark, f"{root}/topic", keep=None)
    ledger = OffsetLedger(spark, f"{root}/requests", ["endpoint", "request_id"])
    posted = read_table(spark, tables_dir, "posted_clicks").withColumn("endpoint", F.lit(0))
    batch = ledger.next_batch(posted, delivered.latest())
    if batch is not None:
        number, requests = batch
        delivered.apply(number, lambda _: ck.publish_clicks(requests))
    return delivered.read_all()


def visitor_profiles_incremental(spark: SparkSession, tables_dir: str,
                                 root: str | None = None) -> DataFrame:
    """Fold the clicks into the profiles one UTC day of arrival at a time.

    Every day's result is committed before the next day starts, so a stopped run
    resumes at the first uncommitted day and the lineage never spans more than a day.
    A day's records are selected on the raw arrival time, which the Parquet scan can
    use to skip row groups; copies of a record share it, so de-duplication stays exact.
    """
    lines = reports.click_lines(spark, tables_dir)
    store = VersionedTable(spark, root or job_folder(spark, "visitor_profiles_incremental"))
    state = profile_seed(spark, tables_dir)
    for n, day in enumerate(arrival_days(lines)):
        span = visits.visit_span(ck.decode_clicks(on_day(lines, day), ["user_id", "event_time"]))
        state = store.apply(n, lambda prev, span=span, base=state: visits.fold_profiles(
            prev if prev is not None else base, span))
    return state


def on_day(records: DataFrame, day) -> DataFrame:
    """Records that arrived on one UTC day (``record_ts`` in ``[day, day + 1)``)."""
    start = F.lit(day).cast("timestamp")
    end = F.date_add(F.lit(day), 1).cast("timestamp")
    return records.filter((F.col("record_ts") >= start) & (F.col("record_ts") < end))


def arrival_days(records: DataFrame) -> list:
    """The batch schedule: the distinct UTC arrival days, in order (one small row each)."""
    return [r["day"] for r in records.select(F.to_date("record_ts").alias("day"))
            .distinct().orderBy("day").collect()]
