"""Period labels and truncations for the hour, day and month grains (UTC).

A period is one bucket of a grain, labelled by formatting the event time:
``yyyyMMddHH`` for hours, ``yyyyMMdd`` for days and ``yyyyMM`` for months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain name, period label pattern and date_trunc unit, finest first.
GRAINS = [("hour", "yyyyMMddHH", "hour"),
          ("day", "yyyyMMdd", "day"),
          ("month", "yyyyMM", "month")]

# The legacy labels: a 12-hour clock for four of the hour metrics, and a device key
# with the month number where the minutes belong.
LEGACY_HOUR_12 = "yyyyMMddhh"
LEGACY_DEVICE_KEY = "yyyyMMddhhMMss"
SECOND_KEY = "yyyyMMddHHmmss"

# Period label length to grain, for labels read back from the counter store.
GRAIN_BY_LABEL_LENGTH = {10: "hour", 8: "day", 6: "month"}


def grain_of_label(label: Column) -> Column:
    length = F.length(label)
    expr = F.lit(None).cast("string")
    for n, grain in GRAIN_BY_LABEL_LENGTH.items():
        expr = F.when(length == n, F.lit(grain)).otherwise(expr)
    return expr


def periods_array(ts: Column, patterns: list[tuple[str, str]] | None = None) -> Column:
    """An array of ``(grain, period)`` structs, one per grain, for ``inline``."""
    patterns = patterns or [(g, p) for g, p, _ in GRAINS]
    return F.array(*[F.struct(F.lit(g).alias("grain"), F.date_format(ts, p).alias("period"))
                     for g, p in patterns])
