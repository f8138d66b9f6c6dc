"""Session helpers and the command-line runner."""

from __future__ import annotations

import os

from incident_analytics import session
from incident_analytics.__main__ import jobs, main
from incident_analytics.plans import line_jobs, stop_jobs


def test_scale_conf_sizes_the_partition_count():
    big = session.scale_conf(100 * 2 ** 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (256 << 20)
    small = session.scale_conf(10 ** 6, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = session.work_path(spark, "t"), session.work_path(spark, "t")
    assert a != b and a.startswith(session.checkpoint_dir(spark))


def test_cli_knows_every_job():
    names = set(jobs())
    assert {"stop_clusters", "ingest_stop_lines", "code_distribution", "sorted_lookup"} <= names
    assert all(hasattr(stop_jobs, n) or hasattr(line_jobs, n) for n in names)


def test_cli_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "codes")
    main(["code_distribution", sf0001, out])
    written = spark.read.parquet(out)
    assert written.count() == stop_jobs.code_distribution(spark, sf0001).count()
