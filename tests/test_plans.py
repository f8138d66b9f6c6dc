"""Physical plans: parsing is one pass, and no job runs Python per row."""

from __future__ import annotations

import pytest

from incident_analytics.plans import line_jobs, stop_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_splits_each_line_once(spark, sf0001):
    plan = _plan(line_jobs.parsed_records(spark, sf0001))
    assert plan.count("split(") == 1
    assert plan.count("FileScan parquet") >= 1


@pytest.mark.parametrize("job", [
    line_jobs.parsed_records, line_jobs.line_quality_report, line_jobs.rejected_lines,
    stop_jobs.encode_stops, stop_jobs.code_distribution, stop_jobs.column_profile,
    stop_jobs.indexed_stops, stop_jobs.kmeans_assign, stop_jobs.cluster_profile,
    stop_jobs.injury_predictions, stop_jobs.distinct_strings, stop_jobs.stop_conflicts,
])
def test_no_python_in_the_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                   "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_encoders_read_only_their_columns(spark, sf0001):
    plan = _plan(stop_jobs.day_part(spark, sf0001))
    schema_part = plan[plan.index("ReadSchema:"):]
    assert "time_of_stop" in schema_part and "description" not in schema_part


def test_cluster_members_computes_cluster_once(spark, sf0001):
    plan = _plan(stop_jobs.cluster_members(spark, sf0001))
    assert "Generate inline" in plan
    assert "Filter" not in plan.split("Generate inline")[1].split("FileScan")[0]


@pytest.mark.parametrize("job", [stop_jobs.index_dictionaries, stop_jobs.sorted_codes,
                                 stop_jobs.sorted_lookup])
def test_single_partition_steps_only_see_per_slice_totals(spark, sf0001, job):
    lines = [line for line in _plan(job(spark, sf0001)).splitlines() if line.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate" in below and "_slice" in below, below
