"""Counters kept for parity with older reports, stored profiles of clicks and what lies in carts, against plain loops."""

import collections
import datetime
import decimal
import re

import pyarrow.parquet as pq
import pytest

from tallyho.plans import change_reports, click_reports

from compare import norm, rows_of_spark
from conftest import tables_dir

FOLDER = tables_dir("odd")


def expected_rows(rows):
    return sorted((norm(tuple(row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def clicks(spark):
    """All valid clicks, each with whether it is its visitor's first."""
    new = {(f.topic_partition, f.record_offset): f.is_new for f in click_reports.flag_visits(spark, FOLDER).collect()}
    made = click_reports.valid_clicks(spark, FOLDER, ["user_id", "channel_id", "event_time", "weight"]).collect()
    return [(c, int(new[c.topic_partition, c.record_offset])) for c in made]


def test_channel_counters_with_the_hours_of_two_clocks(spark, clicks):
    rows = collections.defaultdict(lambda: [0] * 8)
    for c, new in clicks:
        for day in ("%Y%m%d%H", "%Y%m%d", "%Y%m"):
            row = rows[f"{c.channel_id}:{c.event_time.strftime(day)}"]
            row[0] += c.weight
            row[1] += new
        for half_day in ("%Y%m%d%I", "%Y%m%d", "%Y%m"):
            row = rows[f"{c.channel_id}:{c.event_time.strftime(half_day)}"]
            for place, value in ((2, new), (4, 1), (5, new), (6, new), (7, new)):
                row[place] += value
    assert rows_of_spark(click_reports.channel_report_as_written(spark, FOLDER)) == expected_rows(
        (key, *values) for key, values in rows.items())


def test_device_counters_with_tripled_clicks(spark, clicks):
    counts = collections.defaultdict(lambda: [0, 0])
    for c, new in clicks:
        row = counts[c.event_time.strftime("%Y%m%d%I%m%S")]
        row[0] += 3
        row[1] += 3 * new
    assert rows_of_spark(click_reports.device_report_as_written(spark, FOLDER)) == expected_rows(
        (key, n, new, new, n, new, new) for key, (n, new) in counts.items())


def test_estimated_visitors_of_the_site(spark, clicks):
    users = collections.defaultdict(set)
    for c, _ in clicks:
        for grain, label in (("hour", "%Y%m%d%H"), ("day", "%Y%m%d"), ("month", "%Y%m")):
            users[grain, c.event_time.strftime(label)].add(c.user_id)
    told = {(r.grain, r.period): r.uv_estimate for r in click_reports.approx_site_uv(spark, FOLDER).collect()}
    assert told.keys() == users.keys()
    close = [abs(told[key] - len(found)) <= 0.05 * len(found) for key, found in users.items()]
    assert sum(close) >= 0.95 * len(close)


def test_profiles_of_clicking_visitors(spark, clicks):
    def time(text):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
            return None
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(text))
    stored = {r["user_id"]: (time(r["first_visit_time"]), time(r["last_visit_time"]))
              for r in pq.read_table(f"{FOLDER}/visitor_state.parquet").to_pylist()}
    rows = []
    for c, _ in clicks:
        first, last = stored.get(c.user_id, (None, None))
        rows.append((c.topic_partition, c.record_offset, c.user_id, first is not None, first,
                     first and (last or first)))
    assert {row[3] for row in rows} == {True, False}
    assert rows_of_spark(click_reports.attach_profile(spark, FOLDER)) == expected_rows(rows)


def test_what_lies_in_carts(spark):
    def number(text, kind):
        try:
            return kind(text.strip(" "))
        except (AttributeError, ValueError, decimal.InvalidOperation):
            return None
    carts = collections.defaultdict(dict)
    for r in change_reports.apply_changes(spark, FOLDER).where("table_name = 'shopCartAnalysis'").collect():
        carts[r.row_key][r.column_name] = r.value
    prices = {r.row_key: r for r in change_reports.typed_commodity_replica(spark, FOLDER).collect()}
    held = collections.defaultdict(list)
    for cells in carts.values():
        held[number(cells.get("commodityId"), int)].append(cells)
    rows = []
    for commodity, all_cells in held.items():
        details = prices.get(f"mall_commodity:{commodity}")
        users = {number(c.get("userid"), int) for c in all_cells} - {None}
        rows.append((commodity, *((details.name, details.type_id, details.activity_price) if details else [None] * 3),
                     len(all_cells), len(users), sum(number(c.get("commodityNum"), int) or 0 for c in all_cells),
                     sum((number(c.get("commodityAmount"), decimal.Decimal) or 0 for c in all_cells), decimal.Decimal(0))))
    assert rows_of_spark(change_reports.cart_demand(spark, FOLDER)) == expected_rows(rows)
