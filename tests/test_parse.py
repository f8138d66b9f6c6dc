"""Export line parsing: splitting rules against a plain-Python statement of them, edge lines,
and the raw text reader's line numbers."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions.text import split_fields, trim_suffix
from incident_analytics.operators import parse
from incident_analytics.sources import read_export_files


def split_like_jvm(text: str, sep: str = ";") -> list[str]:
    """String.split(sep) with limit 0: all fields, trailing empty ones removed, and an empty
    text giving one empty field."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab; \té", max_size=12), min_size=1, max_size=30))
def test_split_fields_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["f"] for r in df.select("i", split_fields("t").alias("f")).orderBy("i").collect()]
    assert got == [split_like_jvm(t) for t in texts]


def test_trim_suffix(spark):
    df = spark.createDataFrame([("abc,,,,",), ("ab",), ("abcd",), ("xéééé",)],
                               "t string")
    assert [r[0] for r in df.select(trim_suffix("t")).collect()] == ["abc", "", "", "x"]


def _line(fields, trailer=",,,,"):
    return ";".join(fields) + trailer


HEADER = _line([f.replace("_", " ").title() for f in schema.EXPORT_FIELDS])


def _fields(n, geo=True):
    values = [f"v{i}" for i in range(n)]
    if not geo and n == 35:
        values[-1] = ""
    return values


@pytest.fixture
def edge_lines(spark):
    # Made-up export lines covering each rule.
    rows = [
        ("a.txt", 1, HEADER),
        ("a.txt", 2, _line(_fields(35))),                     # kept, 35 fields
        ("a.txt", 3, _line(_fields(35, geo=False))),          # geolocation empty: 34, kept
        ("a.txt", 4, HEADER),                                 # header copy
        ("a.txt", 5, "ab"),                                   # short
        ("a.txt", 6, _line(_fields(33))),                     # 33 fields: dropped
        ("a.txt", 7, _line(_fields(36))),                     # 36 fields: dropped
        ("a.txt", 8, _line(_fields(33) + ["", ""])),          # last two empty: 33, dropped
        ("a.txt", 9, _line(_fields(35) + [""])),              # 36 with last empty: kept as 35
        ("a.txt", 10, '"a","b","c"' + ",,,,"),                # comma-separated: 1 field
        ("a.txt", 11, _line(_fields(35))),                    # repeat of line 2: kept
        ("a.txt", 12, HEADER.lower()),                        # header variant: a data line
        ("b.txt", 1, HEADER),
        ("b.txt", 2, _line(_fields(34), trailer=" \t ,")),    # any 4-char trailer
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_outcomes(edge_lines):
    got = {(r["line_no"], r["file_name"]): (r["outcome"], r["field_count"])
           for r in parse.classify_lines(edge_lines).collect()}
    assert got[(1, "a.txt")] == ("header", 35)
    assert got[(4, "a.txt")] == ("header", 35)
    assert got[(1, "b.txt")] == ("header", 35)
    assert got[(2, "a.txt")] == ("kept", 35)
    assert got[(3, "a.txt")] == ("kept", 34)
    assert got[(5, "a.txt")] == ("short", 0)
    assert got[(6, "a.txt")] == ("dropped", 33)
    assert got[(7, "a.txt")] == ("dropped", 36)
    assert got[(8, "a.txt")] == ("dropped", 33)
    assert got[(9, "a.txt")] == ("kept", 35)
    assert got[(10, "a.txt")] == ("dropped", 1)
    assert got[(11, "a.txt")] == ("kept", 35)
    assert got[(12, "a.txt")] == ("kept", 35)
    assert got[(2, "b.txt")] == ("kept", 34)


def test_records_and_rejects_partition_the_lines(edge_lines):
    records = parse.parse_records(edge_lines)
    rejected = parse.rejected_lines(edge_lines)
    kept = {(r[0], r[1]) for r in records.select(*parse.LINE_KEY).collect()}
    dropped = {(r[0], r[1]) for r in rejected.select(*parse.LINE_KEY).collect()}
    every = {(r[0], r[1]) for r in edge_lines.select(*parse.LINE_KEY).collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == every
    reasons = {r["line_no"]: r["reason"] for r in rejected.where("file_name = 'a.txt'").collect()}
    assert reasons == {1: "header", 4: "header", 5: "short", 6: "field_count",
                       7: "field_count", 8: "field_count", 10: "field_count"}


def test_record_fields_come_from_their_positions(edge_lines):
    rec = parse.parse_records(edge_lines).where("file_name = 'a.txt' AND line_no = 2").first()
    for name, pos in schema.RECORD_POSITIONS:
        assert rec[name] == f"v{pos}"
    assert len(rec) == 2 + len(schema.RECORD_FIELDS)


def test_header_is_line_one_of_first_file(spark):
    lines = spark.createDataFrame(
        [("b.txt", 1, "H2"), ("a.txt", 2, "x"), ("a.txt", 1, "H1"), ("b.txt", 2, "H1")],
        "file_name string, line_no bigint, line string")
    kept = {(r[0], r[1]) for r in parse.drop_header(lines).collect()}
    assert kept == {("b.txt", 1), ("a.txt", 2)}


def test_no_header_when_first_file_lacks_line_one(spark):
    lines = spark.createDataFrame([("a.txt", 2, "x"), ("b.txt", 1, "x")],
                                  "file_name string, line_no bigint, line string")
    assert parse.drop_header(lines).count() == 2


def test_text_reader_numbers_lines_across_blocks(spark, scratch):
    # Made-up export files, big enough to be split into several blocks per file.
    expected = []
    for f in range(3):
        name = f"export_{f}.txt"
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as out:
            for i in range(1, 3001):
                text = f"{name};{i};" + ("x" * (i % 50)) + ("é" if i % 7 == 0 else "")
                if i % 500 == 0:
                    text = ""
                out.write(text + "\n")
                expected.append((name, i, text))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_export_files(spark, scratch)
        assert df.rdd.getNumPartitions() > 3
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)


def test_text_round_trip_through_parser(spark, scratch):
    lines = [HEADER, _line(_fields(35)), "xy", _line(_fields(34))]
    with open(os.path.join(scratch, "one.txt"), "w") as out:
        out.write("\n".join(lines) + "\n")
    records = parse.parse_records(read_export_files(spark, scratch))
    assert sorted(r["line_no"] for r in records.collect()) == [2, 4]


def test_parse_plan_is_one_narrow_pass(spark, edge_lines, scratch):
    path = os.path.join(scratch, "lines")
    edge_lines.write.parquet(path)
    plan = parse.parse_records(spark.read.parquet(path))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert re.search(r"FileScan parquet", plan)


def test_strict_errors_are_not_raised_by_default(spark):
    df = spark.createDataFrame([("7:05",)], "t string")
    from incident_analytics.functions.codes import day_part
    assert df.select(day_part(F.col("t"))).first()[0] == -1


def test_ingest_restarted_at_its_path_leaves_each_line_once(spark, sf0001, scratch):
    from incident_analytics.plans import line_jobs
    path = os.path.join(scratch, "records")
    want = sorted(map(tuple, line_jobs.parsed_records(spark, sf0001).collect()))
    # What a run stopped halfway leaves: some files of an attempt without its success marker.
    (line_jobs.parsed_records(spark, sf0001).limit(50)
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(os.path.join(path, "attempt=0")))
    restarted = line_jobs.ingest_stop_lines(spark, sf0001, path)
    assert sorted(map(tuple, restarted.collect())) == want
    # A further run changes nothing, and another path gets the same rows.
    again = line_jobs.ingest_stop_lines(spark, sf0001, path)
    assert again.inputFiles() == restarted.inputFiles()
    other = line_jobs.ingest_stop_lines(spark, sf0001, os.path.join(scratch, "records_2"))
    assert sorted(map(tuple, other.collect())) == want


def test_text_folder_gives_the_same_records_as_the_table(spark, sf0001, scratch):
    from incident_analytics.__main__ import main
    from incident_analytics.plans import line_jobs
    from incident_analytics.sources import import_export_files, read_stop_lines
    folder, out = os.path.join(scratch, "text"), os.path.join(scratch, "out")
    os.mkdir(folder)
    files = {}
    for row in read_stop_lines(spark, sf0001).orderBy("file_name", "line_no").collect():
        files.setdefault(row["file_name"], []).append(row["line"])
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for line in lines))
    want = sorted(map(tuple, line_jobs.parsed_records(spark, sf0001).collect()))
    found = line_jobs.parsed_records(spark, import_export_files(spark, folder))
    assert sorted(map(tuple, found.collect())) == want
    main(["parsed_records", folder, out, "--text"])
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == want


def test_strict_parse_fails_on_a_short_line(spark, edge_lines):
    from pyspark.errors import PySparkException
    with pytest.raises(PySparkException):
        parse.parse_records(edge_lines, strict=True).collect()
    clean = edge_lines.where("length(line) >= 4")
    assert parse.parse_records(clean, strict=True).count() == \
        parse.parse_records(clean).count()


def test_strict_ingest_fails_on_the_short_lines_of_the_table(spark, sf0001):
    from pyspark.errors import PySparkException
    from incident_analytics.plans import line_jobs
    short = line_jobs.line_quality_report(spark, sf0001).where("outcome = 'short'").count()
    if short:
        with pytest.raises(PySparkException):
            line_jobs.parsed_records(spark, sf0001, strict=True).collect()
    assert line_jobs.parsed_records(spark, sf0001).count() > 0


def test_parsing_inverts_rendering(spark, sf001):
    from incident_analytics.sources import read_stops
    stops = read_stops(spark, sf001)
    kept = dict(schema.RECORD_POSITIONS)
    # Dropped positions get a made-up non-empty filler, so no rendered line ends in empty
    # fields; rows whose kept fields hold the separator cannot round-trip and are left out.
    fields = [F.coalesce(F.col(name), F.lit("")) if name in kept else F.lit("x")
              for name in schema.EXPORT_FIELDS]
    clean = stops.where(~F.concat_ws("", *[F.coalesce(F.col(n), F.lit("")) for n in kept])
                        .contains(";"))
    rendered = clean.select(
        F.lit("r.txt").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat(F.concat_ws(";", *fields), F.lit(",,,,")).alias("line"),
        *[F.coalesce(F.col(n), F.lit("")).alias(f"want_{n}") for n in kept])
    rendered = rendered.persist()
    parsed = parse.parse_records(rendered.select("file_name", "line_no", "line"), header="")
    joined = parsed.join(rendered, ["file_name", "line_no"])
    mismatches = joined.where(" OR ".join(f"{n} <> want_{n}" for n in kept)).count()
    assert parsed.count() == rendered.count() == clean.count() > 0
    assert mismatches == 0
    rendered.unpersist()
