"""Comparing a Spark result with the same query in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(folder)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, fname)}')"
            )
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def normalize(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str, places: int = 6):
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    rel = con.sql(sql)
    want = normalize(rel.fetchall(), places)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (
        spark_df.columns,
        rel.columns,
    )
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
