"""Ingest export text files as they arrive, into the records table, exactly once.

A file stream picks up new export files (all that wait, or ``max_files`` per micro-batch; a file
is never split across micro-batches). Each micro-batch is handled as a static DataFrame: lines are numbered
within their file, parsed by the batch rules and written as a new attempt in a folder named
after the batch id (see ``sources.attempts``). The stream's checkpoint records which files each
batch holds, so a restart replays an unfinished batch with the same files, which writes another
attempt holding the same rows, and then picks up the remaining files. Readers take one
committed attempt per batch: no line is lost or read twice, each file is processed once, and
nothing is deleted.

The header is the first line of the first file by name in the first micro-batch; it is stored
next to the records so that later batches and restarts use the same header.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incident_analytics import schema
from incident_analytics.operators import parse
from incident_analytics.sources.attempts import read_committed, write_attempt
from incident_analytics.sources.export_text import number_tagged_lines, tag_lines

BATCH_COLUMN = "batch_id"


def export_line_stream(spark: SparkSession, landing: str, max_files: int | None = None,
                       path_glob: str | None = None) -> DataFrame:
    """Streaming DataFrame of the lines of text files arriving in ``landing``, tagged with
    their file and block."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return tag_lines(reader.load(landing))


def _stored_header(spark: SparkSession, header_path: str) -> str | None:
    stored = read_committed(spark, header_path)
    rows = stored.take(1) if stored is not None else []
    return rows[0]["header"] if rows else None


def ingest_batch(batch: DataFrame, batch_id: int, records_path: str, header_path: str,
                 quarantine_path: str | None = None) -> None:
    """Parse one micro-batch of tagged lines and write its records (and rejected lines).

    The numbered lines feed the header lookup and one or two outputs, so they are cached for
    the batch (all files that wait, unless ``max_files`` is set) and released at the end.
    """
    spark = batch.sparkSession
    lines = number_tagged_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        header = _stored_header(spark, header_path)
        if header is None:
            found = lines.agg(parse.header_aggregate().alias("header")).take(1)
            header = found[0]["header"] if found else None
            if header is not None:
                write_attempt(spark.createDataFrame([(header,)], "header string"),
                              header_path)
        # Without a header yet (a batch with no first line), no line counts as a header;
        # the batch's lines are still parsed and written.
        header_value = F.lit(header) if header is not None else F.lit(None).cast("string")
        folder = f"{BATCH_COLUMN}={batch_id}"
        write_attempt(parse.parse_records(lines, header=header_value),
                      f"{records_path}/{folder}")
        if quarantine_path:
            write_attempt(parse.rejected_lines(lines, header=header_value),
                          f"{quarantine_path}/{folder}")
    finally:
        lines.unpersist()


def start_export_ingest(spark: SparkSession, landing: str, records_path: str,
                        checkpoint: str, header_path: str | None = None,
                        quarantine_path: str | None = None, max_files: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes the files present and
    stops, otherwise it polls every ``processing_time``."""
    header_path = header_path or f"{records_path}_header"
    stream = export_line_stream(spark, landing, max_files)
    writer = (stream.writeStream
              .foreachBatch(lambda b, i: ingest_batch(b, i, records_path, header_path,
                                                      quarantine_path))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "30 seconds"))
    return writer.start()


RECORD_SCHEMA = ("file_name string, line_no bigint, "
                 + ", ".join(f"{name} string" for name in schema.RECORD_FIELDS))


def read_ingested(spark: SparkSession, records_path: str,
                  empty_schema: str = RECORD_SCHEMA) -> DataFrame:
    """The rows written by the ingest stream so far (records, or rejected lines when given
    the quarantine folder): one committed attempt per micro-batch."""
    committed = read_committed(spark, f"{records_path}/{BATCH_COLUMN}=*")
    return committed if committed is not None else spark.createDataFrame([], empty_schema)
