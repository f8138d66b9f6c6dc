"""Append-only attempts: replays add attempts, readers take one committed attempt each."""

from __future__ import annotations

import os

from incident_analytics.sources.attempts import committed_attempts, read_committed, write_attempt


def test_one_committed_attempt_per_folder(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    for batch in (0, 1):
        folder = os.path.join(scratch, f"batch_id={batch}")
        write_attempt(rows, folder)
        write_attempt(rows, folder)
    # An attempt that never committed (no success marker) is not read, though its id sorts first.
    (rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(os.path.join(scratch, "batch_id=0", "attempt=0")))
    chosen = committed_attempts(spark, os.path.join(scratch, "batch_id=*"))
    assert len(chosen) == 2 and not any(p.endswith("attempt=0") for p in chosen.values())
    assert read_committed(spark, os.path.join(scratch, "batch_id=*")).count() == 4


def test_nothing_committed_reads_as_none(spark, scratch):
    assert read_committed(spark, os.path.join(scratch, "missing")) is None
