"""Reports that follow from single records, against plain loops over the decoded records."""

import collections
import datetime
import json

import pyarrow.parquet as pq
import pytest

from tallyho.plans import change_reports, click_reports

from compare import norm, rows_of_spark
from conftest import tables_dir
from test_changes import CART, decode, distinct_records, row_key

FOLDER = tables_dir("odd")
CLICK_FIELDS = ["user_id", "channel_id", "event_time"]


def expected_rows(rows):
    return sorted((norm(tuple(row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def changes():
    """Every valid change as its topic position, fields, row key and written cells with their places."""
    found = []
    for r in distinct_records(FOLDER):
        reason, fields = decode(r["line"])
        if reason is None:
            db, table, op, cells = fields[2:6]
            written = [(n, name, value) for n, (name, value, flag) in enumerate(cells)
                       if op == "INSERT" or (op == "UPDATE" and flag)]
            found.append(((r["topic_partition"], r["record_offset"]), r, fields, row_key(db, table, cells), written))
    return found


def test_cells_of_changes(spark, changes):
    assert rows_of_spark(change_reports.change_cells(spark, FOLDER)) == expected_rows(
        (*place, n, *cell) for place, _, fields, _, _ in changes for n, cell in enumerate(fields[5]))
    assert rows_of_spark(change_reports.written_columns(spark, FOLDER)) == expected_rows(
        (*place, *cell) for place, _, _, _, written in changes for cell in written)


def test_changes_without_effect_are_dropped(spark, changes):
    kept = [(*place, fields[4], len(written)) for place, _, fields, _, written in changes
            if written or fields[4] == "DELETE"]
    assert len(kept) < len(changes)
    assert rows_of_spark(change_reports.drop_noop_changes(spark, FOLDER)) == expected_rows(kept)


def test_row_keys_and_the_legacy_keys_that_run_together(spark, changes):
    assert rows_of_spark(change_reports.change_row_keys(spark, FOLDER)) == expected_rows(
        (*place, fields[3], key) for place, _, fields, key, _ in changes)
    held = collections.defaultdict(set)
    for _, _, fields, key, _ in changes:
        if fields[3] == CART:
            values = [cell[1].strip(" ") for cell in fields[5]] + [""] * 6
            held["".join(values[i] for i in (4, 0, 1, 5))].add(key)
    assert rows_of_spark(change_reports.cart_key_collisions(spark, FOLDER)) == expected_rows(
        (legacy, len(keys), sorted(keys)) for legacy, keys in held.items() if len(keys) > 1)


def test_rows_that_end_deleted(spark, changes):
    last = {}
    for place, r, fields, key, _ in changes:
        at = (*fields[:2], r["record_ts"], *place)
        last[fields[3], key] = max(last.get((fields[3], key), (("",), "")), (at, fields[4]))
    gone = [(*row, *at[:2]) for row, (at, op) in last.items() if op == "DELETE"]
    assert gone and rows_of_spark(change_reports.replica_tombstones(spark, FOLDER)) == expected_rows(gone)


def test_stored_rows_without_those_ever_deleted(spark, changes):
    deleted = {(fields[3], key) for _, _, fields, key, _ in changes if fields[4] == "DELETE"}
    stored = pq.read_table(f"{FOLDER}/replica_cells.parquet").to_pylist()
    kept = [c.values() for c in stored if (c["table_name"], c["row_key"]) not in deleted]
    assert len(kept) < len(stored)
    assert rows_of_spark(change_reports.delete_keys(spark, FOLDER)) == expected_rows(kept)


def test_rejected_changes_by_day(spark):
    counts = collections.Counter((r["record_ts"].strftime("%Y%m%d"), decode(r["line"])[0])
                                 for r in distinct_records(FOLDER) if decode(r["line"])[0])
    assert rows_of_spark(change_reports.replica_rejects_by_day(spark, FOLDER)) == expected_rows(
        (*key, n) for key, n in counts.items())


def test_stream_time_and_late_clicks(spark):
    clicks = click_reports.valid_clicks(spark, FOLDER, CLICK_FIELDS).collect()
    reached, times, late = {}, [], []
    for c in sorted(clicks, key=lambda c: (c.topic_partition, c.record_offset)):
        now = reached[c.topic_partition] = max(reached.get(c.topic_partition, c.event_time), c.event_time)
        times.append((c.topic_partition, c.record_offset, c.event_time, now, now > c.event_time))
        behind = (now - c.event_time) // datetime.timedelta(milliseconds=1)
        if behind > 2000:
            late.append((c.topic_partition, c.record_offset, c.user_id, c.channel_id, c.event_time, now, behind))
    assert rows_of_spark(click_reports.monotonic_time(spark, FOLDER)) == expected_rows(times)
    assert late and rows_of_spark(click_reports.late_clicks(spark, FOLDER)) == expected_rows(late)


def test_envelopes_give_back_the_posted_bodies(spark):
    posted = {r["request_id"]: r for r in pq.read_table(f"{FOLDER}/posted_clicks.parquet").to_pylist()}
    wrapped = click_reports.wrap_clicks(spark, FOLDER).collect()
    assert sorted(w.request_id for w in wrapped) == sorted(posted)
    for w in wrapped:
        request = posted[w.request_id]
        received = request["received_at"].replace(tzinfo=datetime.timezone.utc)
        since = received - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
        assert json.loads(w.envelope) == {"count": 1, "message": request["body"],
                                          "timeStamp": since // datetime.timedelta(milliseconds=1)}
