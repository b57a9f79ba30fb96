"""Fixed schemas of the raw inputs and readers for them.

Raw inputs are read with a declared schema, never inferred, so that a batch backfill
and a stream over the same folder see identical columns. Every table is one Parquet
file or folder named after the table inside a tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One record as read from the click topic.
CLICK_LINES = ("topic_partition INT, record_offset BIGINT, record_ts TIMESTAMP, line STRING")

# One HTTP request posted to the ingest endpoint.
POSTED_CLICKS = ("request_id BIGINT, received_at TIMESTAMP, content_type STRING, body STRING")

# Stored visitor profiles; times are epoch milliseconds as decimal text.
VISITOR_STATE = "user_id STRING, first_visit_time STRING, last_visit_time STRING"

# One stored counter cell version.
STORED_COUNTERS = ("counter_table STRING, row_key STRING, qualifier STRING, "
                   "cell_value STRING, written_at TIMESTAMP")

# One record as read from the change topic.
CHANGE_LINES = ("topic_partition INT, record_offset BIGINT, record_ts TIMESTAMP, "
                "record_key STRING, line STRING")

CELL = "STRUCT<name: STRING, value: STRING, updated: BOOLEAN>"

# One decoded binlog entry in poll order.
BINLOG_ENTRIES = ("entry_seq BIGINT, batch_id BIGINT, entry_type STRING, log_file STRING, "
                  "log_offset BIGINT, db_name STRING, table_name STRING, op STRING, "
                  f"executed_at TIMESTAMP, rows ARRAY<STRUCT<before: ARRAY<{CELL}>, "
                  f"after: ARRAY<{CELL}>>>")

# One stored cell version of a replicated row.
REPLICA_CELLS = ("table_name STRING, row_key STRING, column_name STRING, "
                 "cell_value STRING, written_at TIMESTAMP")

SCHEMAS = {
    "click_lines": CLICK_LINES,
    "posted_clicks": POSTED_CLICKS,
    "visitor_state": VISITOR_STATE,
    "stored_counters": STORED_COUNTERS,
    "change_lines": CHANGE_LINES,
    "binlog_entries": BINLOG_ENTRIES,
    "replica_cells": REPLICA_CELLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
