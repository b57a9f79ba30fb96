"""Capture of polled log entries, on rows made up for these tests."""

import datetime

import pytest

from tallyho.operators import binlog
from tallyho.sources.tables import BINLOG_ENTRIES

from compare import rows_of_spark

OLD = [("id", "7", False), ("price", "1", False)]
NEW = [("id", "7", False), ("price", "2", True)]


def entry(seq, batch, kind, offset, op, *rows, table="commodity", db="mall"):
    time = datetime.datetime(2026, 3, 1)
    return (seq, batch, kind, "log.1", offset, db, table, op, time, list(rows))


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame([
        entry(1, 1, "TRANSACTIONBEGIN", 10, None),
        entry(2, 1, "ROWDATA", 11, "UPDATE", (OLD, NEW)),
        entry(3, 1, "ROWDATA", 12, "DELETE", (NEW, None)),
        entry(4, 1, "ROWDATA", 13, "INSERT", (None, [("id", "8", True)]), db="other"),
        entry(5, 1, "TRANSACTIONEND", 14, None),
        entry(6, 2, "ROWDATA", 11, "UPDATE", (OLD, NEW)),  # the same log row, polled again
    ], BINLOG_ENTRIES)


def seqs(df):
    return sorted(row.entry_seq for row in df.collect())


def test_tables_and_markers_are_filtered(entries):
    assert seqs(binlog.select_tables(entries)) == [1, 2, 3, 5, 6]
    assert seqs(binlog.drop_transaction_markers(entries)) == [2, 3, 4, 6]


def test_images_are_the_row_after_a_write_and_before_a_delete(entries):
    images = {row.entry_seq: [tuple(cell) for cell in row["columns"]] for row in binlog.row_images(entries).collect()}
    assert images == {2: NEW, 3: NEW, 4: [("id", "8", True)], 6: NEW}


def test_lines_hold_position_table_and_cells(entries):
    lines = {row.entry_seq: row.line for row in binlog.encode_changes(binlog.row_images(entries)).collect()}
    assert lines[2] == "log.1#CS#11#CS#mall#CS#commodity#CS#UPDATE#CS#[[id, 7, false], [price, 2, true]]1"


def test_a_log_row_polled_twice_is_captured_once(entries):
    lines = binlog.capture_binlog(entries).collect()
    assert sorted(row.log_offset for row in lines) == [11, 12, 13]
    assert all(row.line.endswith("]1") for row in lines)
    keys = rows_of_spark(binlog.publish_changes(entries).select("log_offset", "record_key"))
    assert keys == [(11, "mall_commodity:7"), (12, "mall_commodity:7"), (13, "other_commodity:8")]


def test_first_image_of_a_row(entries):
    first = {row.row_key: (row.is_before, [tuple(cell) for cell in row["columns"]])
             for row in binlog.first_images(entries).collect()}
    assert first == {"mall_commodity:7": (True, OLD), "other_commodity:8": (False, [("id", "8", True)])}
