"""Profiles: cardinality estimates within their stated error, and per-column counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators import profile
from incident_analytics.plans import stop_jobs
from incident_analytics.sources import read_stops


def test_approx_distinct_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = read_stops(spark, folder)
        got = {r["column"]: r["distinct_estimate"]
               for r in stop_jobs.approx_distinct_values(spark, folder).collect()}
        exact = rows.agg(*[F.countDistinct(c).alias(c) for c in schema.INDEXED_COLUMNS]).first()
        for c in schema.INDEXED_COLUMNS:
            assert abs(got[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_distinct_of_all_null_column_is_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert profile.approx_distinct(df, ["x"]).first()["distinct_estimate"] == 0


def test_frequent_values_bounds(spark, sf001):
    rows = read_stops(spark, sf001)
    n = rows.count()
    got = {r["location"]: r["rows_estimate"]
           for r in stop_jobs.approx_top_locations(spark, sf001).collect()}
    exact = {r["location"]: r["c"] for r in rows.where("location IS NOT NULL")
             .groupBy("location").agg(F.count(F.lit(1)).alias("c")).collect()}
    for loc, c in exact.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= 0.001 * n


def test_column_profile_laws(spark, odd):
    prof = stop_jobs.column_profile(spark, odd).collect()
    n = read_stops(spark, odd).count()
    assert len(prof) == len(schema.EXPORT_FIELDS)
    for r in prof:
        assert r["rows"] == n and r["null_rows"] + r["blank_rows"] <= r["rows"]


def test_column_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b string")
    got = {r["column"]: tuple(r)[1:] for r in profile.column_profile(df, ["a", "b"]).collect()}
    assert got == {"a": (0, 0, 0, 0), "b": (0, 0, 0, 0)}


def test_preview_is_repeatable(spark, sf001):
    a = [tuple(r) for r in stop_jobs.preview_rows(spark, sf001).collect()]
    b = [tuple(r) for r in stop_jobs.preview_rows(spark, sf001).collect()]
    assert a == b and len(a) == 20
    keys = [(r[0], r[26]) for r in a]
    assert keys == sorted(keys)
