"""Comparison helpers: a Spark result against a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import os

import duckdb


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"create view {name} as select * from read_parquet('{os.path.join(data_dir, f)}')"
            )
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(spark_df, expected: list[tuple]):
    got = rows(spark_df.collect())
    want = rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
