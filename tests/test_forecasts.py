"""Hourly forecasts: complete, blind to later clicks, and better than repeating the last week."""

import collections
import datetime
import math

import pytest
from pyspark.sql import functions as F

from tallyho.operators import forecasts
from tallyho.plans import click_reports, journey_reports

from conftest import tables_dir

START = datetime.datetime(2026, 4, 28)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_week_before(spark, scale):
    folder = tables_dir(scale)
    views, known = collections.Counter(), set()
    hourly = click_reports.valid_clicks(spark, folder, ["channel_id", "event_time", "weight"]).select(
        "channel_id", F.floor((F.unix_seconds("event_time") - F.unix_seconds(F.to_timestamp(F.lit(str(START))))) / 3600)
        .alias("ahead"), "weight")
    for channel, ahead, weight in hourly.collect():
        views[channel, ahead] += weight
        known |= {channel} if ahead < 0 else set()
    rows = journey_reports.channel_traffic_forecast(spark, folder).collect()
    ahead = {(START + datetime.timedelta(hours=n)).strftime("%Y%m%d%H"): n for n in range(168)}
    assert sorted((r.channel_id, ahead[r.hour]) for r in rows) == sorted((c, n) for c in known for n in range(168))
    assert all(r.views == views[r.channel_id, ahead[r.hour]] and r.forecast >= 0 for r in rows)
    error = math.sqrt(sum((r.forecast - r.views) ** 2 for r in rows))
    repeated = math.sqrt(sum((views[r.channel_id, ahead[r.hour] - 168] - r.views) ** 2 for r in rows))
    assert error <= 0.85 * repeated


def test_later_clicks_change_no_forecast(spark):
    schema = "channel_id string, event_time timestamp, weight int"
    before = [("a", START - datetime.timedelta(hours=n), 1 + n % 3) for n in range(1, 400, 7)]
    before.append(("old", START - datetime.timedelta(days=90), 5))
    later = [(c, START + datetime.timedelta(hours=n), 9) for n in range(0, 400, 11) for c in ("a", "new")]
    told = [{(r.channel_id, r.hour): r.forecast for r in
             forecasts.hourly_forecast(spark.createDataFrame(rows, schema), str(START)).collect()}
            for rows in (before, before + later)]
    assert told[0] == told[1] and {c for c, _ in told[0]} == {"a", "old"}
    assert sum(told[0].values()) == pytest.approx(sum(w for c, _, w in before if c == "a") / 4)
    assert forecasts.hourly_forecast(spark.createDataFrame([], schema), str(START)).isEmpty()
