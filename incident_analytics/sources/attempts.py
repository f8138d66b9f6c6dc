"""Append-only outputs for jobs that may run more than once, such as a streaming micro-batch
replayed after a restart.

Each write goes to a new ``attempt=<id>`` folder under its output folder and is committed
by Spark's file commit protocol, which leaves a ``_SUCCESS`` marker only when every task has
finished. A replay writes another attempt with the same rows instead of removing the first,
and readers take exactly one committed attempt per output folder, so every row is read once.
Nothing is ever deleted.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_ATTEMPT = re.compile(r"/attempt=([^/]+)/_SUCCESS$")


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder``; return the attempt's path."""
    path = posixpath.join(folder, f"attempt={uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def committed_attempts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Output folder to its chosen committed attempt, for folders matching ``pattern``.

    The smallest attempt id of each folder is chosen, so every reader picks the same one.
    """
    jvm = spark.sparkContext._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    glob = path_cls(posixpath.join(pattern, "attempt=*", "_SUCCESS"))
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[str, str] = {}
    for status in fs.globStatus(glob) or []:
        marker = status.getPath().toString()
        match = _ATTEMPT.search(marker)
        if not match:
            continue
        attempt = marker[:-len("/_SUCCESS")]
        folder = attempt[:match.start()]
        if folder not in chosen or attempt < chosen[folder]:
            chosen[folder] = attempt
    return chosen


def read_committed(spark: SparkSession, pattern: str) -> DataFrame | None:
    """All rows of one committed attempt per output folder matching ``pattern``, or None
    when nothing is committed yet."""
    chosen = committed_attempts(spark, pattern)
    if not chosen:
        return None
    return spark.read.parquet(*[chosen[k] for k in sorted(chosen)])
