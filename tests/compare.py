"""Helpers that compare a Spark result with rows from another engine."""

import datetime
import decimal
import math

import duckdb


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value else None
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of_spark(df):
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(tables_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = result.fetchall()
    return names, sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, tables_dir, sql, tables):
    names, expected = duckdb_rows(tables_dir, sql, tables)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:5]
    extra = [r for r in got if r not in expected_set][:5]
    assert not missing and not extra, {"missing": missing, "extra": extra}
