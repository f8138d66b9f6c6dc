"""Helpers to compare a Spark result with the same query run by DuckDB, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("stops", "stop_lines", "state_probes")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


# DuckDB result types and the Spark types that hold the same values.
SPARK_TYPE = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
              "DOUBLE[]": "array<double>", "VARCHAR[]": "array<string>",
              "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean"}


def duckdb_types(folder: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [SPARK_TYPE.get(str(t), str(t).lower()) for t in con.sql(sql).types]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_bag(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], \
        (spark_df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_types == duckdb_types(folder, sql), (spark_types, duckdb_types(folder, sql))
    got = bag(spark_df.collect())
    want = bag(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, "
                             f"{sum((got - want).values())} extra\nmissing: {missing}\n"
                             f"extra: {extra}")
