"""K-means clustering of encoded stop rows.

The code columns take few values each, so many rows share one feature vector. The fit runs on
the distinct vectors with their row counts as weights: one aggregation, combined map-side
before its shuffle, shrinks the input, and weighted k-means over it has exactly the same
objective and update steps as k-means over every row. The few centres then travel inside the
query plan as literals; assigning a row to its nearest centre is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators.features import feature_vector
from incident_analytics.operators.rows import where_computed


#: Seeded starts of a fit, and partitions of the distinct vectors that it runs on.
STARTS = 4
SLICES = 16


@dataclass(frozen=True)
class Clustering:
    """Fitted centres, numbered by ascending value of ``order_feature``."""

    features: tuple[str, ...]
    centers: tuple[tuple[float, ...], ...]
    order_feature: str
    iterations: int
    cost: float

    @property
    def k(self) -> int:
        return len(self.centers)


def distinct_vectors(encoded: DataFrame, features: Sequence[str] = schema.BASE_FEATURES,
                     weight: str = "weight") -> DataFrame:
    """Each distinct combination of ``features`` with its row count as a double weight.

    Rows are dealt by their vector into ``SLICES`` partitions and sorted there, so the layout is
    the same for any number of input files and shuffle partitions.
    """
    return (encoded.groupBy(*features)
            .agg(F.count(F.lit(1)).cast("double").alias(weight))
            .repartition(SLICES, *features).sortWithinPartitions(*features))


def fit_weighted(weighted: DataFrame, features: Sequence[str] = schema.BASE_FEATURES,
                 k: int = schema.KMEANS_K, max_iter: int = schema.KMEANS_MAX_ITER,
                 seed: int = schema.KMEANS_SEED, tol: float = 1e-9,
                 order_feature: str = "model_year", weight: str = "weight") -> Clustering:
    """Euclidean k-means over a table of distinct ``features`` with row-count ``weight``.

    ``tol`` is small so that the iterations run until the centres stop moving or
    ``max_iter`` is reached. The caller caches ``weighted`` for the iterations.

    The best of ``STARTS`` seeded starts is kept. Starts sample rows by partition and place,
    so ``weighted`` should come from ``distinct_vectors``, whose layout depends on nothing but
    the vectors. With no more than ``k`` distinct vectors, they are the centres themselves.
    """
    features = tuple(features)
    pos = features.index(order_feature)
    few = weighted.select(*features).limit(k + 1).collect()
    if len(few) <= k:
        centers = sorted((tuple(float(v) for v in row) for row in few),
                         key=lambda c: (c[pos], c))
        return Clustering(features, tuple(centers), order_feature, 0, 0.0)
    vectors = weighted.select(feature_vector(features).alias("features"), weight)
    models = [KMeans(k=k, maxIter=max_iter, seed=seed + start, tol=tol, weightCol=weight,
                     featuresCol="features", predictionCol="cluster").fit(vectors)
              for start in range(STARTS)]
    model = min(models, key=lambda m: m.summary.trainingCost)
    centers = sorted((tuple(float(v) for v in c) for c in model.clusterCenters()),
                     key=lambda c: (c[pos], c))
    summary = model.summary
    return Clustering(features, tuple(centers), order_feature,
                      int(summary.numIter), float(summary.trainingCost))


def fit_kmeans(encoded: DataFrame, features: Sequence[str] = schema.BASE_FEATURES,
               k: int = schema.KMEANS_K, max_iter: int = schema.KMEANS_MAX_ITER,
               seed: int = schema.KMEANS_SEED, tol: float = 1e-9,
               order_feature: str = "model_year") -> Clustering:
    """Euclidean k-means over the unscaled ``features`` of every row (repeats count).

    The fit is weighted over distinct vectors, which are cached for the iterations and
    released afterwards.
    """
    weighted = distinct_vectors(encoded, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_weighted(weighted, features, k, max_iter, seed, tol, order_feature)
    finally:
        weighted.unpersist()


def fit_and_size(encoded: DataFrame, features: Sequence[str] = schema.BASE_FEATURES,
                 k: int = schema.KMEANS_K) -> tuple[Clustering, DataFrame]:
    """Fit k-means and count the rows of each cluster in one read of ``encoded``.

    Every row of a distinct vector falls in the same cluster, so the sizes are weight sums
    over the cached distinct vectors. Returns the clustering and ``(cluster, rows)`` for
    clusters 0..k-1, 0 for a cluster without members.
    """
    weighted = distinct_vectors(encoded, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_weighted(weighted, features, k)
        totals = {r["cluster"]: int(r["rows"]) for r in
                  weighted.groupBy(nearest_center(fitted).alias("cluster"))
                  .agg(F.sum("weight").alias("rows")).collect()}
    finally:
        weighted.unpersist()
    rows = [(c, totals.get(c, 0)) for c in range(k)]
    return fitted, encoded.sparkSession.createDataFrame(rows, "cluster int, rows bigint")


def nearest_center(clustering: Clustering,
                   columns: Sequence[Column] | None = None) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index.

    ``|x - c|^2 = |x|^2 + |c|^2 - 2 c.x`` and ``|x|^2`` is the same for every centre, so
    the nearest centre has the smallest linear score ``|c|^2 - 2 c.x``: each feature enters
    once per centre. ``columns`` are the feature expressions, by default the columns named
    by the clustering.
    """
    cols = columns if columns is not None else [F.col(c) for c in clustering.features]
    scores = []
    for center in clustering.centers:
        score = F.lit(sum(v * v for v in center))
        for col, v in zip(cols, center):
            if v != 0.0:
                score = score - F.lit(2.0 * v) * col.cast("double")
        scores.append(score)
    best = F.lit(0)
    best_score = scores[0]
    for j in range(1, len(scores)):
        best = F.when(scores[j] < best_score, F.lit(j)).otherwise(best)
        best_score = F.least(best_score, scores[j])
    return best.cast("int")


def assign(encoded: DataFrame, clustering: Clustering,
           keep: Sequence[str] = ("stop_id", "charge"), out: str = "cluster") -> DataFrame:
    """``keep`` columns and the cluster of each row."""
    return encoded.select(*keep, nearest_center(clustering).alias(out))


def centers_table(encoded: DataFrame, clustering: Clustering) -> DataFrame:
    """``(cluster, position, feature, value)``: one row per centre coordinate."""
    rows = [(i, p, name, value)
            for i, center in enumerate(clustering.centers)
            for p, (name, value) in enumerate(zip(clustering.features, center))]
    return encoded.sparkSession.createDataFrame(
        rows, "cluster int, position int, feature string, value double")


def cluster_sizes(assigned: DataFrame, k: int, cluster: str = "cluster") -> DataFrame:
    """Row count of every cluster 0..k-1, with 0 for a cluster without members."""
    spark = assigned.sparkSession
    counts = assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(k).select(F.col("id").cast("int").alias(cluster))
    return (ids.join(counts, cluster, "left")
            .select(cluster, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def cluster_members(report: DataFrame, cluster_id: int = 1,
                    cluster: str = "cluster") -> DataFrame:
    """Report rows of one cluster; the cluster is computed once per row, not again in a
    pushed-down filter."""
    return where_computed(report, F.col(cluster) == F.lit(cluster_id))


def cluster_profile(report: DataFrame,
                    attributes: Sequence[str] = schema.REPORT_COLUMNS,
                    cluster: str = "cluster") -> DataFrame:
    """Rows per cluster, attribute and exact value (NULL is one value).

    The attributes are unpivoted and counted in one aggregation, combined map-side.
    """
    pairs = report.select(cluster, *[F.col(a).cast("string").alias(a) for a in attributes]) \
        .unpivot([cluster], list(attributes), "attribute", "value")
    return (pairs.groupBy(cluster, "attribute", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def flag_rates(assigned: DataFrame, flags: Sequence[str] = schema.FLAG_COLUMNS,
               cluster: str = "cluster") -> DataFrame:
    """Per cluster and flag code column: ``rows``, ``yes_rows`` (code 1), ``unknown_rows``
    (code -1) and ``yes_share`` = yes_rows / rows. One aggregation, combined map-side."""
    aggs = []
    for f in flags:
        aggs += [F.count_if(F.col(f) == 1).alias(f"{f}__yes"),
                 F.count_if(F.col(f) == -1).alias(f"{f}__unknown")]
    per_cluster = assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = per_cluster.select(
        cluster, "rows",
        F.explode(F.array(*[F.struct(F.lit(f).alias("flag"),
                                     F.col(f"{f}__yes").alias("yes_rows"),
                                     F.col(f"{f}__unknown").alias("unknown_rows"))
                            for f in flags])).alias("f"))
    return stacked.select(cluster, "f.flag", "rows", "f.yes_rows", "f.unknown_rows",
                          (F.col("f.yes_rows") / F.col("rows")).alias("yes_share"))
