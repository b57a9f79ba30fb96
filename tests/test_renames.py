"""Replicas that follow key changes, against a model that applies the log row by row."""

import datetime
import random
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyho.plans import change_reports
from tallyho.sources.tables import BINLOG_ENTRIES, REPLICA_CELLS

from compare import norm, rows_of_spark
from conftest import tables_dir
from test_changes import row_key
from test_history import log_rows

COLUMNS = re.findall(r"(\w+) (?:BIGINT|STRING|TIMESTAMP|ARRAY)", BINLOG_ENTRIES)


def model(entries, stored):
    rows = {}
    for c in sorted(stored, key=lambda c: c["written_at"]):
        rows.setdefault((c["table_name"], c["row_key"]), {})[c["column_name"]] = c["cell_value"]
    for e, row in log_rows(entries):
        key = lambda cells: (e["table_name"], row_key(e["db_name"], e["table_name"],
                                                      [(c["name"], c["value"] or "") for c in cells]))
        before, after = row["before"], row["after"]
        if e["op"] == "DELETE":
            if before:
                rows.pop(key(before), None)
        elif after:
            if e["op"] == "UPDATE" and before and key(before) != key(after) and key(before) in rows:
                rows[key(after)] = rows.pop(key(before))
            rows.setdefault(key(after), {}).update(
                {c["name"]: c["value"] for c in after if e["op"] == "INSERT" or c["updated"]})
    return sorted((norm((*key, name, value)) for key, cells in rows.items() for name, value in cells.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_log_matches_model(spark, scale):
    folder = tables_dir(scale)
    expected = model(pq.read_table(f"{folder}/binlog_entries.parquet").to_pylist(),
                     pq.read_table(f"{folder}/replica_cells.parquet").to_pylist())
    assert rows_of_spark(change_reports.replicate_renamed_rows(spark, folder)) == expected


def made_up_log(seed, size):
    """Random changes of few keys, made up for the test, so that rows move often, in chains and onto each other."""
    rng = random.Random(seed)
    image = lambda key, flags: rng.choice([None, []]) if rng.random() < 0.03 else [
        {"name": name, "value": value, "updated": flag} for name, value, flag in
        zip(("id", "name", "price", "name"), (str(key), f"n{rng.random():.4f}", f"p{rng.random():.4f}", "again"), flags)]
    entries = []
    for n in range(size):
        op = rng.choices(["INSERT", "UPDATE", "DELETE"], [2, 12, 1])[0]
        rows = [{"before": image(rng.randrange(9), [False] * 3), "after": image(
            rng.randrange(9), [rng.random() < 0.6 for _ in range(rng.choice([3, 4]))])} for _ in range(rng.choice([1, 3]))]
        entries.append(dict(zip(COLUMNS, (
            n, n // 10, "ROWDATA", f"log.{n // 25:03}", n % 25 * 7, "mall", "commodity", op,
            datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc), rows))))
    return entries


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_moves_in_one_run_or_several(spark, seed):
    entries = made_up_log(seed, 150)
    stored = [dict(table_name="commodity", row_key=f"mall_commodity:{key}", column_name=name, cell_value=f"{name}{key}",
                   written_at=datetime.datetime(2026, 3, 1)) for key in range(5) for name in ("name", "colour")]
    names = list(stored[0])
    root = tempfile.mkdtemp(prefix="renames-", dir="/tmp")

    def tables(polled):
        folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
        for table, rows, columns, schema in [("binlog_entries", polled, COLUMNS, BINLOG_ENTRIES),
                                             ("replica_cells", stored, names, REPLICA_CELLS)]:
            spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).coalesce(1) \
                .write.parquet(f"{folder}/{table}.parquet")
        return folder

    # Nothing yet, a part, the same part with later entries (a batch of it polled twice), and only old entries.
    again = [e | {"entry_seq": 1000 + e["entry_seq"], "batch_id": 1000} for e in entries[40:60]]
    for polled, known in [([], 0), (entries[:70], 70), (entries + again, 150), (entries[:70], 150)]:
        got = rows_of_spark(change_reports.replicate_renamed_rows(spark, tables(polled), root))
        assert got == model(entries[:known], stored)
    assert rows_of_spark(change_reports.replicate_renamed_rows(spark, tables(entries))) == got
