"""Session helpers: where jobs write their tables, and settings suited to the jobs.

Jobs that write tables or cut lineage use the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh folder of its
own, since there the local disk is the whole cluster.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts at
# run time, splits skewed join partitions and broadcasts a join side only once its measured
# size is under the broadcast threshold. Checkpoint files of DataFrames that are no longer
# referenced are deleted, so long-running sessions do not fill the shared folder.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with one partition per ``partition_bytes`` of input, at least two
    per core, and adaptive execution merges small ones at run time; scans split files at the same size.
    Dictionary ranking uses the shuffle partition count for its range slices, so its
    per-slice table grows with this number, not with the data.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="incident-analytics-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's table ``name`` under the checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2048) -> Iterator[None]:
    """Inside this block, tasks exchange at most ``rows`` rows at a time with their Python workers.

    Both sides hold a whole batch, so rows with long texts or lists take much memory in the usual
    batches. Only what runs inside the block is concerned; a smaller limit of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows if int(before) <= 0 else min(rows, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
