"""Change decoding and replay checked against a plain sequential model.

The model reads the change records with pyarrow, decodes each line with string
scanning (no regular expressions) and replays the changes key by key in log order.
"""

import re

import pyarrow.parquet as pq
import pytest

from tallyho.plans import change_reports

from compare import norm, rows_of_spark
from conftest import tables_dir

SEP = "#CS#"
CART = "shopCartAnalysis"


def parse_cells(inner):
    """Cells of the text between the outer brackets, or None when malformed."""
    if inner == "":
        return []
    cells, i = [], 0
    while True:
        if not inner.startswith("[", i):
            return None
        j = inner.find(", ", i + 1)
        if j < 0:
            return None
        name, start = inner[i + 1:j], j + 2
        search = start
        while True:
            hits = [(inner.find(f", {flag}]", search), flag) for flag in ("true", "false")]
            hits = [h for h in hits if h[0] >= 0]
            if not hits:
                return None
            at, flag = min(hits)
            end = at + len(flag) + 3
            if end == len(inner) or inner.startswith(", [", end):
                break
            search = at + 1
        cells.append((name, inner[start:at], flag == "true"))
        if end == len(inner):
            return cells
        i = end + 2


def decode(line):
    """``(reason, fields)`` of one change line."""
    fields = line.split(SEP)
    if len(fields) < 6:
        return "too_few_fields", None
    log_file, offset, db, table, op, cell_field = fields[:6]
    if not re.fullmatch(r"[+-]?[0-9]+", offset) or not -2**63 <= int(offset) < 2**63:
        return "bad_offset", None
    if op not in ("INSERT", "UPDATE", "DELETE"):
        return "bad_op", None
    digits = len(cell_field) - len(cell_field.rstrip("0123456789"))
    body, glued = (cell_field[:-digits], cell_field[-digits:]) if digits else (cell_field, "")
    if not (body.startswith("[") and body.endswith("]") and len(body) >= 2):
        return "bad_cells", None
    cells = parse_cells(body[1:-1])
    if cells is None:
        return "bad_cells", None
    batch = glued if glued else (fields[6] if len(fields) > 6 else None)
    batch_no = int(batch) if batch is not None and re.fullmatch(r"[+-]?[0-9]+", batch) \
        and -2**31 <= int(batch) < 2**31 else None
    return None, (log_file, int(offset), db, table, op, cells, batch_no)


def distinct_records(folder):
    table = pq.read_table(f"{folder}/change_lines.parquet").to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["topic_partition"], r["record_offset"]), r)
    return list(seen.values())


def row_key(db, table, cells):
    def value(i):
        return cells[i][1].strip(" ") if i < len(cells) else ""
    if table == CART:
        return ":".join(value(i) for i in (4, 0, 1, 5))
    return f"{db}_{table}:{value(0)}"


def model_apply(records):
    changes = {}
    for r in records:
        reason, dec = decode(r["line"])
        if reason is None:
            log_file, offset, db, table, op, cells, _ = dec
            order = (log_file, offset, r["record_ts"], r["topic_partition"], r["record_offset"])
            changes.setdefault((table, row_key(db, table, cells)), []).append((order, op, cells))
    out = []
    for (table, key), items in changes.items():
        items.sort(key=lambda x: x[0])
        last_delete = max((n for n, it in enumerate(items) if it[1] == "DELETE"), default=-1)
        state = {}
        for _, op, cells in items[last_delete + 1:]:
            for name, value, updated in cells:
                if op == "INSERT" or (op == "UPDATE" and updated):
                    state[name] = value
        out.extend((table, key, name, value) for name, value in state.items())
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_model(spark, scale):
    folder = tables_dir(scale)
    records = distinct_records(folder)
    expected, rejects = [], []
    for r in records:
        reason, dec = decode(r["line"])
        pos = (r["topic_partition"], r["record_offset"])
        if reason is None:
            log_file, offset, db, table, op, cells, batch = dec
            expected.append(norm((*pos, log_file, offset, db, table, op,
                                  [list(c) for c in cells], batch)))
        else:
            rejects.append((*pos, reason, r["line"]))
    got = rows_of_spark(change_reports.decode_changes(spark, folder))
    assert got == sorted(expected, key=repr)
    got_rejects = rows_of_spark(change_reports.change_rejects(spark, folder))
    assert got_rejects == sorted(rejects, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_matches_model(spark, scale):
    folder = tables_dir(scale)
    expected = model_apply(distinct_records(folder))
    assert rows_of_spark(change_reports.apply_changes(spark, folder)) == expected


def test_parse_cells_keeps_commas_and_brackets():
    # Made-up cell lists for the test.
    assert parse_cells("[a, x, y, true], [b, [1], false]") == [("a", "x, y", True),
                                                               ("b", "[1]", False)]
    assert parse_cells("[a, , true]") == [("a", "", True)]
    assert parse_cells("[a, true]") is None
