"""Reader for raw export text files: one row per line, with its file name and line number.

Spark splits large files into blocks read by different tasks, and ``spark.read.text`` keeps
no line numbers. Line numbers are rebuilt without sending a file through one task: each line
is tagged with its block's start offset and a row id that is consecutive within a block; a
small table of per-block line counts gives each block's first line number.

That table has one row per input split, so its size is the input size over the split size.
It is written as a table and read back, so Spark knows its size when it chooses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.session import work_path
from incident_analytics.sources.tables import STOP_LINES, table_path, write_table


def read_export_files(spark: SparkSession, path: str, *, path_glob: str | None = None,
                      encoding: str = "UTF-8") -> DataFrame:
    """Read every text file under ``path`` as ``(file_name, line_no, line)``.

    ``file_name`` is the file's base name and ``line_no`` its 1-based line number. Lines end
    at ``\\n``, ``\\r\\n`` or ``\\r``; the break itself is not part of ``line``.
    """
    reader = spark.read.format("text").option("encoding", encoding)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return number_lines(reader.load(path))


def import_export_files(spark: SparkSession, path: str, *, path_glob: str | None = None,
                        encoding: str = "UTF-8") -> str:
    """Store the text files under ``path`` as the table of export lines in a new folder.

    Returns that folder. Every job over export lines takes it like any other table folder.
    """
    folder = work_path(spark, "export")
    write_table(read_export_files(spark, path, path_glob=path_glob, encoding=encoding),
                table_path(folder, STOP_LINES))
    return folder


def tag_lines(raw: DataFrame) -> DataFrame:
    """Text-file rows (column ``value``) with their file path, base name and block start.

    Works on batch reads and on file streams alike.
    """
    return raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the lines of a text-file read (column ``value``) within each file."""
    return number_tagged_lines(tag_lines(raw))


def number_tagged_lines(tagged: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from lines tagged by ``tag_lines``.

    Takes a static DataFrame, such as a file stream's micro-batch.
    """
    tagged = tagged.withColumn("_row", F.monotonically_increasing_id())
    blocks = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_first_line", F.coalesce(F.sum("_lines").over(before), F.lit(0)) + F.lit(1))
    blocks = blocks.select("_path", "_block", "_first_row", "_first_line")
    blocks = write_table(blocks, work_path(tagged.sparkSession, "line-blocks"))
    return (tagged.join(blocks, ["_path", "_block"])
            .select("file_name",
                    (F.col("_first_line") + F.col("_row") - F.col("_first_row"))
                    .cast("bigint").alias("line_no"),
                    "line"))
