"""Binlog capture: polled binlog entries to change lines and topic records.

Entries arrive in poll order; a poll batch may be handed out twice with new entry and
batch ids but the same log positions and content. Every operator here is narrow
except the de-duplication of log rows, which keys on ``(log_file, log_offset,
row_index)`` and keeps the copy from the earliest poll batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .changes import OPS, cell_text, log_position, row_key

MARKERS = ["TRANSACTIONBEGIN", "TRANSACTIONEND"]
LOG_ROW = ["log_file", "log_offset", "row_index"]


def select_tables(entries: DataFrame, pattern: str = r"mall\..*") -> DataFrame:
    """Entries whose ``db.table`` matches ``pattern`` as a whole (case-sensitive)."""
    qualified = F.concat_ws(".", F.col("db_name"), F.col("table_name"))
    return entries.filter(qualified.rlike(f"^(?:{pattern})$"))


def drop_transaction_markers(entries: DataFrame) -> DataFrame:
    """Entries that are not transaction begin or end markers."""
    return entries.filter(~F.coalesce(F.col("entry_type").isin(*MARKERS), F.lit(False)))


def row_images(entries: DataFrame) -> DataFrame:
    """One change per affected row: the before image for deletes, the after image otherwise."""
    rowdata = entries.filter((F.col("entry_type") == "ROWDATA") & F.col("op").isin(*OPS))
    exploded = rowdata.select("entry_seq", "batch_id", "log_file", "log_offset", "db_name",
                              "table_name", "op", "executed_at",
                              F.posexplode("rows").alias("row_index", "row"))
    image = F.when(F.col("op") == "DELETE", F.col("row.before")).otherwise(F.col("row.after"))
    return exploded.select("entry_seq", F.col("row_index").cast("int").alias("row_index"),
                           "log_file", "log_offset", "db_name", "table_name", "op",
                           image.alias("columns"), "batch_id", "executed_at")


def change_line(images: DataFrame) -> Column:
    """The delimited change line of a row image (batch number glued to the bracket)."""
    header = F.concat_ws("#CS#", F.col("log_file"), F.col("log_offset").cast("string"),
                         F.col("db_name"), F.col("table_name"), F.col("op"))
    return F.concat(header, F.lit("#CS#"), cell_text(F.col("columns")),
                    F.col("batch_id").cast("string"))


def encode_changes(images: DataFrame) -> DataFrame:
    return images.select("entry_seq", "row_index", change_line(images).alias("line"))


def unique_log_rows(images: DataFrame, extra: list | None = None) -> DataFrame:
    """Each log row once, taken from the earliest poll batch that holds it."""
    payload = F.struct(F.col("batch_id"), change_line(images).alias("line"),
                       *(extra or []))
    return (images.select(*LOG_ROW, payload.alias("p"))
            .groupBy(*LOG_ROW).agg(F.min("p").alias("p"))
            .select(*LOG_ROW, "p.*"))


def capture_binlog(entries: DataFrame) -> DataFrame:
    images = row_images(drop_transaction_markers(entries))
    return unique_log_rows(images).select(*LOG_ROW, "line")


def publish_changes(entries: DataFrame) -> DataFrame:
    """Topic records for captured lines, keyed by the replica row key of the image."""
    images = row_images(drop_transaction_markers(entries))
    key = row_key(F.col("db_name"), F.col("table_name"), F.col("columns")).alias("record_key")
    return (unique_log_rows(images, [key])
            .select(*LOG_ROW, "record_key", F.col("line").alias("value")))


def first_images(entries: DataFrame) -> DataFrame:
    """The first image of every replica row in the log: ``table_name, row_key, is_before, columns``.

    An update shows a row before and after; the key of each image comes from its own cells.
    Copies from a repeated poll batch share a position and content, so they change nothing.
    """
    image = lambda after, cells: F.struct(F.lit(after).alias("after"), cells.alias("columns"))
    before, after = image(0, F.col("row.before")), image(1, F.col("row.after"))
    images = (F.when(F.col("op") == "INSERT", F.array(after))
              .when(F.col("op") == "DELETE", F.array(before)).otherwise(F.array(before, after)))
    rows = (entries.filter((F.col("entry_type") == "ROWDATA") & F.col("op").isin(*OPS))
            .select("log_file", "log_offset", "db_name", "table_name", "op",
                    F.posexplode("rows").alias("row_index", "row"))
            .select(*LOG_ROW, "db_name", "table_name", F.inline(images)).where(F.size("columns") > 0))
    return (rows.groupBy("table_name", row_key(F.col("db_name"), F.col("table_name"), F.col("columns"))
                         .alias("row_key"))
            .agg(F.min(F.struct(*LOG_ROW, "after", "columns")).alias("first"))
            .select("table_name", "row_key", (F.col("first.after") == 0).alias("is_before"),
                    "first.columns"))


def keyed_images(entries: DataFrame) -> DataFrame:
    """Unique row images with their replica row keys and log positions."""
    images = row_images(drop_transaction_markers(entries))
    first = (images.select(*LOG_ROW, F.struct("batch_id", "db_name", "table_name", "op",
                                              "columns").alias("p"))
             .groupBy(*LOG_ROW).agg(F.min("p").alias("p"))
             .select(*LOG_ROW, "p.*"))
    return first.select(
        "*", row_key(F.col("db_name"), F.col("table_name"), F.col("columns")).alias("row_key"),
        log_position(F.col("log_file"), F.col("log_offset"), part=F.col("row_index"))
        .alias("position"))
