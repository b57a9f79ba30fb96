"""Change-data reports and replica builds over a folder of tables.

Changes are decoded from the raw ``change_lines`` topic records (each topic position
once, undecodable records left out, see :func:`change_rejects`) or captured from
``binlog_entries``. Replicas are computed by log position, so they do not depend on
the order in which records reached the topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import binlog as bl
from ..operators import changes as ch
from ..operators import history, keyed, renames
from ..session import job_folder, use_utc
from ..sources.store import VersionedTable, run_writer
from ..sources.tables import read_table

REPLICA_COLUMNS = ["table_name", "row_key", "column_name", "value"]

CART_SPEC = {
    "user_id": ("userid", "bigint"),
    "commodity_id": ("commodityId", "bigint"),
    "commodity_num": ("commodityNum", "int"),
    "amount": ("commodityAmount", "decimal(12,2)"),
    "add_time": ("addTime", "timestamp"),
    "merchant_id": ("merchantId", "bigint"),
}

COMMODITY_SPEC = {
    "commodity_id": ("commodityId", "bigint"),
    "name": ("commodityName", None),
    "type_id": ("commodityTypeId", "int"),
    "original_price": ("originalPrice", "decimal(12,2)"),
    "activity_price": ("activityPrice", "decimal(12,2)"),
}


def change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "change_lines")


def binlog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "binlog_entries")


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.decode_changes(change_lines(spark, tables_dir), keep_arrival=True)


def topic_position() -> F.Column:
    """Log order of topic changes: file, offset as a number, then arrival and position."""
    return ch.log_position(F.col("log_file"), F.col("log_offset"), F.col("record_ts"),
                           F.col("topic_partition"), F.col("record_offset"))


def keyed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.with_row_keys(decoded(spark, tables_dir))


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.decode_changes(change_lines(spark, tables_dir))


def change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.change_rejects(change_lines(spark, tables_dir))


def change_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.change_cells(decode_changes(spark, tables_dir))


def written_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.written_columns(decode_changes(spark, tables_dir))


def drop_noop_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.drop_noop_changes(decode_changes(spark, tables_dir)).select(
        *ch.POSITION, "op", "written")


def change_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.with_row_keys(decode_changes(spark, tables_dir)).select(
        *ch.POSITION, "table_name", "row_key")


def route_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each effective change as an upsert or delete, written below ``root`` in one folder per target table."""
    routed = ch.route_changes(decode_changes(spark, tables_dir))
    write = run_writer(spark, root or job_folder(spark, "routed_changes"), "routed")
    return write("routed", routed.withColumn("table", F.col("target")), folders="table").select(routed.columns)


def replica_from_changes(keyed: DataFrame, position: F.Column,
                         base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    writes, deletes = ch.change_events(keyed, position)
    if base is not None:
        writes = writes.unionByName(base)
    return ch.replay(writes, deletes)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, _ = replica_from_changes(keyed_changes(spark, tables_dir), topic_position())
    return cells.select(*REPLICA_COLUMNS)


def replica_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    last = ch.last_changes(keyed_changes(spark, tables_dir), topic_position())
    return last.filter(F.col("op") == "DELETE").select(
        "table_name", "row_key", F.col("pos.log_file").alias("log_file"),
        F.col("pos.log_offset").alias("log_offset"))


def current_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored replicas after all changes, without writing them."""
    base = ch.stored_base(read_table(spark, tables_dir, "replica_cells"))
    cells, _ = replica_from_changes(keyed_changes(spark, tables_dir), topic_position(), base)
    return cells.select(*REPLICA_COLUMNS)


def decoded_once(spark: SparkSession, tables_dir: str, write: Callable[..., DataFrame]) -> DataFrame:
    """The valid changes with row keys; they and the records that cannot be decoded (``rejects``) are written."""
    records = write("decoded", ch.with_row_keys(ch.decode_change_records(change_lines(spark, tables_dir)))
                    .drop("record_key").dropDuplicates(ch.POSITION))
    write("rejects", records.where("reason is not null").select(*ch.POSITION, "reason", "line"))
    return records.where("reason is null")


def replicate_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change topic to the replicas below ``root``, which start as the stored ones.

    Cells and deletes keep their log positions. A later call goes on from them, so records that were applied
    before change nothing, late ones find their place, and a deleted row stays deleted even if the topic no
    longer holds its delete.
    """
    folder = root or job_folder(spark, "replicate_tables")
    write, replica = run_writer(spark, folder, "cells"), VersionedTable(spark, f"{folder}/cells")
    writes, deletes = ch.change_events(decoded_once(spark, tables_dir, write), topic_position())
    last = replica.latest()
    if last is None:
        writes = writes.unionByName(ch.stored_base(read_table(spark, tables_dir, "replica_cells")))
    else:
        writes = writes.unionByName(replica.read(last))
        deletes = deletes.unionByName(VersionedTable(spark, f"{folder}/deletes").read(last))
    cells, tombstones = ch.replay(writes, deletes)
    write("deletes", tombstones)
    return write("cells", cells).select(*REPLICA_COLUMNS)


def cart_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = keyed_changes(spark, tables_dir).filter(F.col("table_name") == ch.CART_TABLE)
    pairs = carts.select(ch.legacy_cart_key(F.col("columns")).alias("legacy_key"),
                         "row_key").distinct()
    return (pairs.groupBy("legacy_key")
            .agg(F.count("*").cast("int").alias("n_keys"),
                 F.array_sort(F.collect_list("row_key")).alias("row_keys"))
            .filter(F.col("n_keys") >= 2))


def cart_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = apply_changes(spark, tables_dir).filter(F.col("table_name") == ch.CART_TABLE)
    return ch.typed_rows(cells, CART_SPEC)


def typed_commodity_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = current_replica(spark, tables_dir).filter(F.col("table_name") == "commodity")
    return ch.typed_rows(cells, COMMODITY_SPEC)


def delete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replica cells after removing every row deleted in the change log."""
    deleted = keyed_changes(spark, tables_dir).filter(F.col("op") == "DELETE")
    stored = read_table(spark, tables_dir, "replica_cells")
    return keyed.delete_rows(stored, deleted, ["table_name", "row_key"])


def select_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.select_tables(binlog_entries(spark, tables_dir)).select(
        "entry_seq", "db_name", "table_name")


def drop_transaction_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.drop_transaction_markers(binlog_entries(spark, tables_dir)).select(
        "entry_seq", "entry_type", "op")


def row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.row_images(binlog_entries(spark, tables_dir)).drop("batch_id", "executed_at")


def encode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.encode_changes(bl.row_images(binlog_entries(spark, tables_dir)))


def capture_binlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The change lines of the polled entries, written below ``root``."""
    write = run_writer(spark, root or job_folder(spark, "capture_binlog"), "lines")
    return write("lines", bl.capture_binlog(binlog_entries(spark, tables_dir)))


def publish_changes(spark: SparkSession, tables_dir: str, root: str | None = None,
                    partitions: int = 4) -> DataFrame:
    """Topic records of captured changes, written below ``root`` with their partitions and offsets."""
    records = bl.publish_changes(binlog_entries(spark, tables_dir))
    write = run_writer(spark, root or job_folder(spark, "publish_changes"), "topic")
    placed = history.in_log_order(write("records", records), bl.LOG_ROW, partitions)
    return write("topic", placed).select(records.columns)


def replicate_binlog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replicas built from the polled entries alone, written below ``root``."""
    images = bl.keyed_images(binlog_entries(spark, tables_dir))
    cells, _ = replica_from_changes(images, F.col("position"))
    write = run_writer(spark, root or job_folder(spark, "replicate_binlog"), "cells")
    return write("cells", cells.select(*REPLICA_COLUMNS))


def replicate_renamed_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the polled entries to the stored replicas; a row whose key changes moves with all its cells.

    The cells and the place in the log up to which they hold (``applied``) are written below ``root``. A later
    call goes on from there and leaves out what was polled again, so a key that a row has left stays free.
    """
    folder = root or job_folder(spark, "replicate_renamed_rows")
    write, replica = run_writer(spark, folder, "cells"), VersionedTable(spark, f"{folder}/cells")
    changes, last = history.row_changes(binlog_entries(spark, tables_dir)), replica.latest()
    place = F.struct(*bl.LOG_ROW)
    if last is None:
        stored = ch.stored_base(read_table(spark, tables_dir, "replica_cells")).select(*REPLICA_COLUMNS)
        applied = changes.select(*bl.LOG_ROW)
    else:
        stored, done = replica.read(last), VersionedTable(spark, f"{folder}/applied").read(last)
        applied = changes.select(*bl.LOG_ROW).unionByName(done)
        for row in done.collect():  # one row, or none if nothing was polled yet
            reached = F.struct(F.lit(row["log_file"]), F.lit(row["log_offset"]).cast("long"), F.lit(row["row_index"]))
            changes = changes.where((F.col("log_file") >= row["log_file"]) & (place > reached))
    steps = write("steps", renames.row_steps(changes, stored))
    stretches = write("stretches", renames.in_stretches(steps))
    places = renames.last_places(stretches, VersionedTable(spark, f"{folder}/moves"))
    write("applied", applied.agg(F.max(place).alias("last")).where("last is not null").select("last.*"))
    return write("cells", renames.surviving_cells(stretches, places)).where("column_name is not null")


def replica_rejects_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many change records could not be decoded, per UTC day of arrival and reason."""
    rejects = ch.change_rejects(change_lines(spark, tables_dir), "record_ts")
    return (rejects.groupBy(F.date_format("record_ts", "yyyyMMdd").alias("day"), "reason")
            .agg(F.count("*").alias("rejects")))


def cart_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What lies in carts per commodity, with the commodity's current name and price."""
    nothing = F.lit(0)
    demand = cart_replica(spark, tables_dir).groupBy("commodity_id").agg(
        F.count("*").alias("cart_rows"), F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("commodity_num"), nothing).alias("quantity"),
        F.coalesce(F.sum("amount"), nothing).cast("decimal(22,2)").alias("amount"))
    details = typed_commodity_replica(spark, tables_dir).select(
        "row_key", "name", "type_id", "activity_price")
    key = F.concat(F.lit("mall_commodity:"), F.col("commodity_id").cast("string"))
    return demand.join(details, key == F.col("row_key"), "left").select(
        "commodity_id", "name", "type_id", "activity_price", "cart_rows", "users", "quantity", "amount")


def replica_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica cells that differ from what the next log entries show the row held.

    Only rows whose first image in those entries is a before image tell what the replica
    should hold. Values are compared without outer spaces; null counts as absent.
    """
    keys = ["table_name", "row_key"]
    shown = bl.first_images(binlog_entries(spark, tables_dir)).filter("is_before")
    absent = F.lit(None).cast("string")
    source = (shown.select(*keys, F.posexplode("columns").alias("place", "cell"))
              .groupBy(*keys, F.col("cell.name").alias("column_name"))
              .agg(F.max(F.struct("place", "cell.value")).alias("last"))
              .select(*keys, "column_name", absent.alias("replica_value"),
                      F.col("last.value").alias("source_value")))
    replica = (current_replica(spark, tables_dir).join(shown.select(*keys), keys, "left_semi")
               .select(*keys, "column_name", F.col("value").alias("replica_value"),
                       absent.alias("source_value")))
    both = (source.unionByName(replica).groupBy(*keys, "column_name")
            .agg(F.max("replica_value").alias("replica_value"),
                 F.max("source_value").alias("source_value")))
    return both.filter(~F.trim("replica_value").eqNullSafe(F.trim("source_value")))


def replica_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each replicated row and when it was valid, written below ``root``.

    Each call builds the history anew from all entries; readers see the last one that was finished.
    """
    write = run_writer(spark, root or job_folder(spark, "replica_history"), "history")
    steps = write("steps", history.version_steps(binlog_entries(spark, tables_dir)))
    return write("history", history.row_versions(write("changes", history.version_changes(steps))))


def cart_prices_when_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = ch.stored_base(read_table(spark, tables_dir, "replica_cells"))
    return history.prices_when_added(keyed_changes(spark, tables_dir), topic_position(), base)


def rekey_change_topic(spark: SparkSession, tables_dir: str, root: str | None = None,
                       partitions: int = 4) -> DataFrame:
    """Rebuild the change topic so that the changes of a replica row lie in one partition in log order.

    Written below ``root``: the records (``topic``) with their partitions and offsets, and those that cannot be
    decoded (``rejects``). As a late change still takes its place in the log, each call builds the topic anew
    from all records; one that was cut off leaves the last finished topic in place.
    """
    write = run_writer(spark, root or job_folder(spark, "rekeyed_changes"), "topic")
    records = decoded_once(spark, tables_dir, write).select(
        F.col("topic_partition").alias("source_partition"), F.col("record_offset").alias("source_offset"),
        "log_file", "log_offset", "record_ts", F.col("row_key").alias("record_key"), F.col("line").alias("value"))
    order = ["log_file", "log_offset", "record_ts", "source_partition", "source_offset"]
    return write("topic", history.in_log_order(records, order, partitions).select(
        "source_partition", "source_offset", "topic_partition", "record_offset", "record_key", "value"))
