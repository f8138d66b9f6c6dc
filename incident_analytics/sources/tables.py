"""Readers for the stop tables stored as Parquet.

Each reader takes the folder holding the tables and, optionally, the columns a job needs, so
the Parquet scan reads only those columns.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

STOPS = "stops"
STOP_LINES = "stop_lines"
STATE_PROBES = "state_probes"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_stops(spark: SparkSession, folder: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The loaded stop export: one row per charge of a stop."""
    return read_table(spark, folder, STOPS, columns)


def read_stop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines: ``file_name``, ``line_no`` (1-based) and ``line``."""
    return read_table(spark, folder, STOP_LINES, ["file_name", "line_no", "line"])


def read_state_probes(spark: SparkSession, folder: str) -> DataFrame:
    """State codes to look up: ``probe_id`` and ``probe``."""
    return read_table(spark, folder, STATE_PROBES, ["probe_id", "probe"])


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    By default the write fails if ``path`` exists, so nothing already there is replaced;
    jobs write each run to a new path. The file commit protocol publishes a job's files only
    when all its tasks have succeeded, so tasks retried after a lost executor add nothing
    twice, and a run stopped halfway publishes nothing.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
