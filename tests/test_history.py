"""Versions of replicated rows, prices as of an addition and the rebuilt topic, against sequential models."""

import collections
import datetime
import decimal
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyho.operators import history, ordered
from tallyho.plans import change_reports
from tallyho.sources.tables import BINLOG_ENTRIES

from compare import norm, rows_of_spark
from conftest import tables_dir
from test_changes import decode, distinct_records, row_key

SCALES = ["sf0.01", "odd"]


def log_rows(entries):
    """Each row of the log once, in log order."""
    rows = {}
    for e in sorted(entries, key=lambda e: e["batch_id"]):
        if e["entry_type"] == "ROWDATA" and e["op"] in ("INSERT", "UPDATE", "DELETE"):
            for i, row in enumerate(e["rows"] or []):
                rows.setdefault((e["log_file"], e["log_offset"], i), (e, row))
    return [rows[place] for place in sorted(rows)]


def model_history(entries):
    versions, seen = collections.defaultdict(list), set()

    def key_of(entry, cells):
        return entry["table_name"], row_key(entry["db_name"], entry["table_name"],
                                            [(c["name"], c["value"] or "") for c in cells])

    def close(key, at):
        if versions[key] and versions[key][-1]["to"] is None and versions[key][-1]["open"]:
            versions[key][-1].update(to=at, open=False)

    for e, row in log_rows(entries):
        before = row["before"] if e["op"] != "INSERT" else None
        after = row["after"] if e["op"] != "DELETE" else None
        old = key_of(e, before) if before else None
        new = key_of(e, after) if after else None
        if before and old not in seen:
            versions[old].append({"from": None, "to": None, "open": True,
                                  "cells": {c["name"]: c["value"] for c in before}})
        seen.update(k for k in (old, new) if k)
        if before and (e["op"] == "DELETE" or (after and new != old)):
            close(old, e["executed_at"])
        if after:
            cells = {c["name"]: c["value"] for c in after}
            last = versions[new][-1] if versions[new] else None
            if not (last and last["open"] and last["cells"] == cells):
                close(new, e["executed_at"])
                versions[new].append({"from": e["executed_at"], "to": None, "open": True, "cells": cells})
    return sorted((norm((*key, n, v["from"], v["to"], v["cells"])) for key, all_ in versions.items()
                   for n, v in enumerate(all_, 1)), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_history_matches_model(spark, scale):
    folder = tables_dir(scale)
    entries = pq.read_table(f"{folder}/binlog_entries.parquet").to_pylist()
    assert rows_of_spark(change_reports.replica_history(spark, folder)) == model_history(entries)


def test_history_of_renamed_repeated_and_empty_images(spark):
    # Made-up log entries for the test.
    cell = lambda **values: [{"name": k, "value": v, "updated": True} for k, v in values.items()]
    at = lambda minute: datetime.datetime(2026, 5, 1, 0, minute, tzinfo=datetime.timezone.utc)
    log = [("UPDATE", "f1", 9, cell(id="1", name="a"), cell(id="2", name="a")),
           ("UPDATE", "f1", 10, cell(id="2", name="a"), cell(id="2", name="a")),
           ("INSERT", "f2", 1, None, cell(id="1", name="b")),
           ("UPDATE", "f2", 2, cell(id="2", name="a"), cell(id="1", name="b")),
           ("DELETE", "f3", 1, cell(id="1", name="b"), None), ("DELETE", "f3", 2, [], None),
           ("DELETE", "f3", 3, cell(id="7", name=None), None), ("INSERT", "f4", 0, None, cell(id="1", name="b"))]
    columns = re.findall(r"(\w+) (?:BIGINT|STRING|TIMESTAMP|ARRAY)", BINLOG_ENTRIES)
    entries = [dict(zip(columns, (n, n, "ROWDATA", file, offset, "mall", "commodity", op, at(n),
                                  [{"before": before, "after": after}])))
               for n, (op, file, offset, before, after) in enumerate(log)]
    polled_again = [entries[0] | {"entry_seq": 50, "batch_id": 50}]
    df = spark.createDataFrame([tuple(e[c] for c in columns) for e in entries + polled_again], BINLOG_ENTRIES)
    got = rows_of_spark(history.row_versions(history.version_changes(history.version_steps(df))))
    assert got == model_history(entries)
    assert [(row[1], row[2]) for row in got] == [
        ("mall_commodity:1", 1), ("mall_commodity:1", 2), ("mall_commodity:1", 3),
        ("mall_commodity:2", 1), ("mall_commodity:7", 1)]


def price(text):
    try:
        value = decimal.Decimal(text.strip(" "))
        return value.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    except (decimal.InvalidOperation, AttributeError):
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_prices_of_what_is_put_into_carts_match_model(spark, scale):
    folder = tables_dir(scale)
    stored = {}
    for c in sorted(pq.read_table(f"{folder}/replica_cells.parquet").to_pylist(), key=lambda c: c["written_at"]):
        if (c["table_name"], c["column_name"]) == ("commodity", "activityPrice"):
            stored[c["row_key"]] = c["cell_value"]
    changes = []
    for r in distinct_records(folder):
        reason, fields = decode(r["line"])
        if reason is None:
            place = (r["topic_partition"], r["record_offset"])
            changes.append(((fields[0], fields[1], r["record_ts"], *place), fields))
    changes.sort(key=lambda c: c[0])
    # Prices that a change sets count only after all changes at its place in the log.
    current, waiting, additions = dict(stored), [], []
    for place, (log_file, offset, db, table, op, cells, _) in changes:
        if waiting and waiting[0][0] != (log_file, offset):
            current.update(w[1] for w in waiting)
            waiting = []
        if table == "commodity":
            key = row_key(db, table, cells)
            if op == "DELETE":
                waiting.append(((log_file, offset), (key, None)))
            waiting += [((log_file, offset), (key, value)) for name, value, updated in cells
                        if name == "activityPrice" and (op == "INSERT" or (op == "UPDATE" and updated))]
        if table == "shopCartAnalysis" and op == "INSERT":
            named = {name: value.strip(" ") for name, value, _ in cells}
            commodity = named.get("commodityId")
            additions.append((*place[3:], named.get("userid"), commodity, current.get(f"mall_commodity:{commodity}")))
    current.update(w[1] for w in waiting)
    expected = sorted((norm((*a[:4], price(a[4]), price(current.get(f"mall_commodity:{a[3]}")))) for a in additions),
                      key=repr)
    assert rows_of_spark(change_reports.cart_prices_when_added(spark, folder)) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_rebuilt_topic_keeps_rows_together_in_log_order(spark, scale):
    folder, root = tables_dir(scale), tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    topic = change_reports.rekey_change_topic(spark, folder, root).collect()
    source = {(r["topic_partition"], r["record_offset"]): (r, *decode(r["line"])) for r in distinct_records(folder)}
    valid = {place: (r, fields) for place, (r, reason, fields) in source.items() if reason is None}
    assert sorted((t.source_partition, t.source_offset) for t in topic) == sorted(valid)
    offsets, partition_of, last = collections.defaultdict(list), {}, {}
    for t in sorted(topic, key=lambda t: (t.topic_partition, t.record_offset)):
        r, fields = valid[t.source_partition, t.source_offset]
        assert (t.value, t.record_key) == (r["line"], row_key(fields[2], fields[3], fields[5]))
        offsets[t.topic_partition].append(t.record_offset)
        assert partition_of.setdefault(t.record_key, t.topic_partition) == t.topic_partition
        place = (fields[0], fields[1], r["record_ts"], t.source_partition, t.source_offset)
        assert last.get(t.record_key, ("",)) < place
        last[t.record_key] = place
    assert all(found == list(range(len(found))) for found in offsets.values())
    if len(partition_of) >= 1000:
        shares = collections.Counter(partition_of.values())
        assert len(shares) == 4 and min(shares.values()) >= len(partition_of) / 10
    rejects = spark.read.parquet(f"{root}/rejects/v=1")
    assert rows_of_spark(rejects) == rows_of_spark(change_reports.change_rejects(spark, folder))
    # A second run gives the same topic, neither longer nor in another order.
    assert rows_of_spark(change_reports.rekey_change_topic(spark, folder, root)) == sorted(
        (norm(tuple(t)) for t in topic), key=repr)


def test_counts_and_neighbours_across_ranges(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("key"), "id")
    in_tens = F.floor(F.col("id") / 10)
    counted = ordered.running_count(rows, ["key"], in_tens, ["id"], "place", F.col("id") % 2 == 0)
    told = ordered.neighbour(ordered.neighbour(counted, ["key"], in_tens, ["id"], ["id"], "previous"),
                             ["key"], in_tens, ["id"], ["id"], "next", after=True)
    for row in told.collect():
        assert row.place == len([i for i in range(row.key, row.id + 1, 3) if i % 2 == 0])
        assert (row.previous.id if row.previous else None) == (row.id - 3 if row.id >= 3 else None)
        assert (row.next.id if row.next else None) == (row.id + 3 if row.id + 3 < 100 else None)
