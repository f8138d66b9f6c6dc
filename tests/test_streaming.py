"""Streaming jobs on small files the tests write: every line or row lands exactly once across
a stop and restart, and the stream's results equal the batch jobs' results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators import cluster, encode, parse
from incident_analytics.sources import read_export_files
from incident_analytics.streaming import ingest, scoring

HEADER = ";".join(schema.EXPORT_FIELDS) + ",,,,"


def _data_line(i, n=35):
    fields = [f"f{i}_{p}" for p in range(n)]
    fields[1] = f"{i % 24:02d}:00:00"
    return ";".join(fields) + ",,,,"


def _write_export(folder, name, lines):
    # Made-up export lines; the file appears in the folder whole, by a rename.
    tmp = os.path.join(folder, "." + name + ".tmp")
    with open(tmp, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    os.rename(tmp, os.path.join(folder, name))


def test_ingest_stream_lands_every_line_once_across_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    records = os.path.join(scratch, "records")
    checkpoint = os.path.join(scratch, "checkpoint")
    files = {
        "export_a.txt": [HEADER, _data_line(1), _data_line(2, 34), "ab", _data_line(3, 20)],
        "export_b.txt": [HEADER, _data_line(4), _data_line(4), HEADER],
        "export_c.txt": [HEADER, _data_line(5, 36), _data_line(6)],
    }
    quarantine = os.path.join(scratch, "quarantine")
    _write_export(landing, "export_a.txt", files["export_a.txt"])
    ingest.start_export_ingest(spark, landing, records, checkpoint,
                               quarantine_path=quarantine).awaitTermination()
    # Restart on the same checkpoint with nothing new: nothing is added.
    ingest.start_export_ingest(spark, landing, records, checkpoint,
                               quarantine_path=quarantine).awaitTermination()
    for name in ("export_b.txt", "export_c.txt"):
        _write_export(landing, name, files[name])
    ingest.start_export_ingest(spark, landing, records, checkpoint,
                               quarantine_path=quarantine).awaitTermination()
    rejected = sorted((r["file_name"], r["line_no"], r["reason"])
                      for r in ingest.read_ingested(spark, quarantine).collect())
    assert rejected == [("export_a.txt", 1, "header"), ("export_a.txt", 4, "short"),
                        ("export_a.txt", 5, "field_count"), ("export_b.txt", 1, "header"),
                        ("export_b.txt", 4, "header"), ("export_c.txt", 1, "header"),
                        ("export_c.txt", 2, "field_count")]
    got = sorted((r["file_name"], r["line_no"])
                 for r in ingest.read_ingested(spark, records).collect())
    batch = parse.parse_records(read_export_files(spark, landing))
    want = sorted((r["file_name"], r["line_no"]) for r in batch.collect())
    assert got == want == [("export_a.txt", 2), ("export_a.txt", 3), ("export_b.txt", 2),
                           ("export_b.txt", 3), ("export_c.txt", 3)]


def test_replayed_batch_is_not_written_twice(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _write_export(landing, "e.txt", [HEADER, _data_line(1), _data_line(2)])
    records = os.path.join(scratch, "records")
    lines = ingest.tag_lines(spark.read.text(landing))
    for _ in range(2):
        ingest.ingest_batch(lines, 0, records, records + "_header")
    assert ingest.read_ingested(spark, records).count() == 2


def _stop_rows(spark, n, start):
    # Made-up stop rows with a spread of hours, violation types and model years.
    rows = [(start + i, f"c{i % 3}", f"{(start + i) % 24:02d}:10:00",
             ["Citation", "Warning", "Other"][i % 3], str(1960 + (i * 7) % 58),
             "02 - Car", "WHITE", "M")
            for i in range(n)]
    df = spark.createDataFrame(rows, "stop_id long, charge string, time_of_stop string, "
                                     "violation_type string, year string, vehicle_type string, "
                                     "race string, gender string")
    df = df.withColumn("recorded_at", F.timestamp_seconds(F.col("stop_id") * 3600))
    for c in schema.RECORD_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit("No"))
    return df


def test_stream_scoring_matches_batch_assignment(spark, scratch):
    source = os.path.join(scratch, "source")
    output = os.path.join(scratch, "scored")
    checkpoint = os.path.join(scratch, "checkpoint")
    first, second = _stop_rows(spark, 60, 0), _stop_rows(spark, 30, 5000)
    every = first.unionByName(second)
    fitted = scoring.fitted_centers(spark, every, os.path.join(scratch, "centers"))
    first.write.parquet(os.path.join(source, "part-1"))
    scoring.start_cluster_scoring(spark, source, first.schema, fitted, output,
                                  checkpoint).awaitTermination()
    again = scoring.fitted_centers(spark, every, os.path.join(scratch, "centers"))
    assert again.centers == fitted.centers
    second.write.parquet(os.path.join(source, "part-2"))
    scoring.start_cluster_scoring(spark, source, first.schema, again, output,
                                  checkpoint).awaitTermination()
    got = sorted((r["stop_id"], r["charge"], r["cluster"])
                 for r in scoring.read_scored(spark, output).collect())
    batch = cluster.assign(encode.encode(every), fitted)
    want = sorted((r["stop_id"], r["charge"], r["cluster"]) for r in batch.collect())
    assert got == want and len(got) == 90


def test_ingest_survives_a_crash_after_writing_a_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    records = os.path.join(scratch, "records")
    header = records + "_header"
    checkpoint = os.path.join(scratch, "checkpoint")
    _write_export(landing, "export_a.txt", [HEADER, _data_line(1), _data_line(2)])
    _write_export(landing, "export_b.txt", [HEADER, _data_line(3), _data_line(4, 34)])
    crashed = []

    def flaky(batch, batch_id):
        ingest.ingest_batch(batch, batch_id, records, header)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("made-up failure after the batch was written")

    def run():
        return (ingest.export_line_stream(spark, landing, max_files=1)
                .writeStream.foreachBatch(flaky)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    query = run()
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert crashed == [1]
    run().awaitTermination()
    got = sorted((r["file_name"], r["line_no"])
                 for r in ingest.read_ingested(spark, records).collect())
    assert got == [("export_a.txt", 2), ("export_a.txt", 3), ("export_b.txt", 2),
                   ("export_b.txt", 3)]
