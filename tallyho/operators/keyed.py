"""Keyed-table operations: column upserts, lookups and whole-row deletes.

A stored table keyed by one column is changed a batch at a time. Each operation is one
join on the key, so it shards by key across the cluster; the updates are expected to
hold one row per key (aggregate them first), which keeps every join one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_columns(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite the supplied columns of stored rows and create the absent rows.

    ``updates`` holds the key and a subset of the table's columns; a null there means
    "not supplied", so the stored value (blank or null included) is kept. Rows without
    an update are unchanged. Output columns are the table's, in its order.
    """
    supplied = [c for c in updates.columns if c != key]
    t, u = table.alias("t"), updates.alias("u")
    cols = []
    for c in table.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"t.{key}"), F.col(f"u.{key}")).alias(key))
        elif c in supplied:
            cols.append(F.coalesce(F.col(f"u.{c}"), F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full").select(*cols)


def lookup(table: DataFrame, keys: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The stored ``columns`` of each key in ``keys`` (distinct); a miss gives nulls."""
    return (keys.select(key).distinct()
            .join(table.select(key, *columns), key, "left")
            .select(key, *columns))


def delete_rows(table: DataFrame, deleted: DataFrame, keys: list[str]) -> DataFrame:
    """Remove whole rows whose key is in ``deleted``; unknown keys change nothing."""
    return table.join(deleted.select(*keys).distinct(), keys, "left_anti")
