"""Repair of garbled export lines and the drift of a new export, on rows made up for the tests."""

from __future__ import annotations

import pytest

from incident_analytics import schema
from incident_analytics.operators import drift, repair
from incident_analytics.plans import export_jobs
from tests.compare import assert_same_bag
from tests.conftest import table_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (export_jobs.repair_stop_lines, export_jobs.REPAIRED_LINES_SQL),
    (export_jobs.export_drift, export_jobs.EXPORT_DRIFT_SQL)], ids=["repair", "drift"])
def test_job_matches_sql(spark, scale, job, sql):
    folder = table_folder(scale)
    assert_same_bag(job(spark, folder), folder, sql)


FIELDS = [f"f{i}" for i in range(34)] + ["(39.1, -77.2)"]


def _described(text: str) -> list[str]:
    return [*FIELDS[:4], text, *FIELDS[5:]]


@pytest.mark.parametrize("line,description", [
    (";".join(FIELDS), "f4"),
    (";".join(FIELDS[:34]), "f4"),
    (";".join(FIELDS[:34]) + ";", "f4"),
    (";".join(_described("NO; LAMP;;")), "NO; LAMP;;"),
    (";".join([*_described("A;B"), "x", "y"]), "A;B"),
    (";".join([*FIELDS, "x", "y"]), "f4"),
    ('"' + '","'.join(_described('A;"B')) + '"', 'A;"B'),
    ('"' + '","'.join(_described('A","B')) + '"', 'A","B'),
    (";".join(FIELDS[:33]), None),
    ('"', None),
    ("", None),
])
def test_no_field_shifts(spark, line, description):
    lines = [("a", 1, "header"), ("a", 2, line + "tail"), ("b", 1, "header"), ("b", 2, "abc")]
    split = repair.split_repaired(spark.createDataFrame(
        lines, "file_name string, line_no bigint, line string"))
    found = [r.asDict() for r in repair.repaired_records(split).collect()]
    want = {name: FIELDS[at] for name, at in schema.RECORD_POSITIONS} | {
        "file_name": "a", "line_no": 2, "description": description}
    assert found == ([] if description is None else [want])


def test_drift_by_hand(spark):
    old = spark.createDataFrame([("x", "p"), ("x", "p"), ("y", None), ("é", "")], "a string, b string")
    new = spark.createDataFrame([("x", ""), ("z", "p")], "a string, b string")
    for loaded in (old, old.unionByName(old)):
        got = {r["field"]: tuple(r)[1:] for r in drift.field_drift(loaded, new, ["a", "b"]).collect()}
        assert got == {"a": (0.5, 0.5, "z"), "b": (0.0, 0.0, None)}
    for pair in ((old.limit(0), new), (old, new.limit(0)), (old.limit(0), new.limit(0))):
        rows = drift.field_drift(*pair, ["a", "b"]).collect()
        assert sorted(map(tuple, rows)) == [("a", None, None, None), ("b", None, None, None)]
