"""Live cluster assignment: stop rows arriving as a stream get the nearer of centres fitted
beforehand on the stop table.

The centres are fitted once, stored as a small table (an append-only attempt, see
``operators.stored``) and reloaded on every start, so a restart scores with the same centres.
Scoring is a stateless projection with the centres as literals. The Parquet file sink commits
each micro-batch's files through its own log, so a restarted stream neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from incident_analytics import schema
from incident_analytics.operators import cluster, encode
from incident_analytics.operators.stored import stored_clustering
from incident_analytics.streaming.counts import stop_row_stream


def fitted_centers(spark: SparkSession, stops: DataFrame, path: str,
                   features=schema.BASE_FEATURES) -> cluster.Clustering:
    """The stored centres, fitting and storing them first when there are none."""
    return stored_clustering(spark, path,
                             lambda: cluster.fit_kmeans(encode.encode(stops), features))


def score_rows(rows: DataFrame, fitted: cluster.Clustering,
               keep=("stop_id", "charge", "recorded_at")) -> DataFrame:
    """``keep`` columns and the cluster of the nearer centre; streams and tables alike."""
    encoded = encode.encode(rows, keep=keep, code_columns=fitted.features)
    return encoded.select(*keep, cluster.nearest_center(fitted).alias("cluster"))


def start_cluster_scoring(spark: SparkSession, source: str, row_schema: StructType | str,
                          fitted: cluster.Clustering, output_path: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start scoring stop rows arriving under ``source`` into the Parquet table at
    ``output_path``."""
    scored = score_rows(stop_row_stream(spark, source, row_schema, max_files), fitted)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "30 seconds"))
    return writer.start()


def read_scored(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows scored so far (only files the sink has committed)."""
    return spark.read.parquet(output_path).select(
        "stop_id", "charge", "recorded_at", F.col("cluster").cast("int"))
