"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest one, then every node and its
smaller neighbours at theirs. Both steps are aggregations with map-side combining and joins;
no neighbourhood is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.session import work_path
from incident_analytics.sources import write_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    kept = least.select("a", F.col("m").alias("b"))
    return moved.unionByName(kept).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes: ``node`` and ``component``, the smallest node of its component.

    ``links`` has columns ``a`` and ``b``, in any order and repeated or not. Nodes without links
    to others don't appear.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = write_table(_small_star(_large_star(edges)), work_path(spark, "stars"))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
