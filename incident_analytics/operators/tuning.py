"""Choosing a forest's size by cross-validation on the training rows alone.

The trees of a forest are grown independently and level by level. So the first trees of a large
forest are a smaller forest, and a deep tree cut at some depth is a shallow one. Each fold trains
the largest forest and measures all sizes on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators.classify import TEST, TRAIN, forest, prepare
from incident_analytics.session import work_path

#: Candidate sizes and the folds of the training rows.
TREES, DEPTHS = (3, 10, 30), (5, 10)
FOLDS = 3

_REPORT = ("trees int, depth int, area_pr double, best boolean, test_precision double, "
           "test_recall double")


def fold_of(keys: Sequence[str], folds: int = FOLDS, seed: int = schema.FOREST_SEED + 1) -> Column:
    """Fold from 0 of each row: a hash of its key, so the same however rows are partitioned.

    The seed differs from the training split's, so folds don't follow that split's buckets.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(folds)).cast("int")


def _cut_votes(nodes: list, depth: int) -> list[float]:
    """What each leaf of a tree votes, from 0 to 1, when the tree is cut at ``depth``.

    ``nodes`` are the tree's nodes by number, parents before children and left before right.
    Sibling leaves that predict the same are merged, as training does with every tree.
    """
    level, source = [0] * len(nodes), list(range(len(nodes)))
    inner = [node["leftChild"] >= 0 for node in nodes]
    for i, node in enumerate(nodes):
        if inner[i]:
            level[node["leftChild"]] = level[node["rightChild"]] = level[i] + 1
    ends = [not inner[i] or level[i] >= depth for i in range(len(nodes))]
    for i in reversed(range(len(nodes))):
        if not ends[i]:
            left, right = nodes[i]["leftChild"], nodes[i]["rightChild"]
            ends[i] = (ends[left] and ends[right]
                       and nodes[left]["prediction"] == nodes[right]["prediction"])
    for i, node in enumerate(nodes):
        if inner[i] and (ends[i] or source[i] != i):
            source[node["leftChild"]] = source[node["rightChild"]] = source[i]
    counts = [nodes[source[i]]["impurityStats"] for i in range(len(nodes)) if not inner[i]]
    return [c[1] / sum(c) if sum(c) else 0.0 for c in counts]


def _areas(model: RandomForestClassificationModel, rows: DataFrame,
           sizes: Sequence[tuple[int, int]]) -> list[float]:
    """The area under the precision-recall curve on ``rows`` for each size of the forest.

    A row passes through the trees once. The leaves that it reaches give its scores for all sizes,
    and rows with equal scores are measured as one with their number as its weight.
    """
    spark, path = rows.sparkSession, work_path(rows.sparkSession, "fold-forest")
    model.write().save(path)
    stored = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "leftChild", "rightChild", "prediction", "impurityStats")
    trees: list[list] = [[] for _ in range(model.getNumTrees)]
    for node in sorted(stored.collect(), key=lambda x: (x["treeID"], x["id"])):
        trees[node["treeID"]].append(node)
    starts = np.cumsum([0] + [sum(n["leftChild"] < 0 for n in tree) for tree in trees[:-1]])
    votes = {depth: np.array([v for tree in trees for v in _cut_votes(tree, depth)])
             for depth in {d for _, d in sizes}}
    names = [f"trees_{t}_depth_{d}" for t, d in sizes]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column(1).flatten().to_numpy().reshape(-1, len(starts)).astype(np.int64)
            leaves += starts
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(votes[d][leaves[:, :t]].sum(axis=1))
                                     for t, d in sizes], ["label", *names])

    walker = (model.copy().setLeafCol("_leaves").setPredictionCol("").setRawPredictionCol("")
              .setProbabilityCol(""))
    scored = (walker.transform(rows.select("label", "_vector"))
              .select("label", vector_to_array("_leaves").alias("leaves"))
              .mapInArrow(score, ", ".join(f"{c} double" for c in ["label", *names]))
              .groupBy("label", *names).agg(F.count("*").cast("double").alias("rows"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return [BinaryClassificationEvaluator(
            rawPredictionCol=name, labelCol="label", weightCol="rows",
            metricName="areaUnderPR").evaluate(scored) for name in names]
    finally:
        scored.unpersist()


def tune_forest(examples: DataFrame, split_keys: Sequence[str] = ("stop_id",),
                trees: Sequence[int] = TREES, depths: Sequence[int] = DEPTHS
                ) -> tuple[DataFrame, RandomForestClassificationModel | None]:
    """Compare forest sizes and return the report and the chosen forest.

    The report has one row per size: ``area_pr`` is the mean area under the precision-recall curve
    over the folds, and ``best`` marks the highest (ties: fewer trees, then less depth). The best
    size is trained again on all training rows and measured on the test rows, which take no part
    before: ``test_precision`` and ``test_recall`` are NULL where undefined and for other sizes.
    With a fold without rows, no size can be measured: no area, no best one and no model.
    """
    spark = examples.sparkSession
    rows = prepare(examples, split_keys, split_keys).withColumn("fold", fold_of(split_keys))
    rows = rows.drop(*split_keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        training = rows.where(F.col("split") == TRAIN)
        sizes = [(t, d) for t in sorted(trees) for d in sorted(depths)]
        if training.select("fold").distinct().count() < FOLDS:
            return spark.createDataFrame([(t, d, None, False, None, None) for t, d in sizes],
                                         _REPORT), None
        totals = dict.fromkeys(sizes, 0.0)
        # A single tree considers all features at each split, so it is no part of a larger forest.
        for group in ([s for s in sizes if s[0] == 1], [s for s in sizes if s[0] != 1]):
            for fold in range(FOLDS if group else 0):
                largest = forest(trees=max(t for t, _ in group), max_depth=max(d for _, d in group))
                model = largest.fit(training.where(F.col("fold") != fold))
                for size, area in zip(group, _areas(model, training.where(F.col("fold") == fold),
                                                    group)):
                    totals[size] += area
        areas = [totals[size] / FOLDS for size in sizes]
        best = areas.index(max(areas))
        chosen = forest(trees=sizes[best][0], max_depth=sizes[best][1]).fit(training)
        scored = chosen.transform(rows.where(F.col("split") == TEST))
        hit = (F.col("prediction") == 1.0) & (F.col("label") == 1.0)
        measured = scored.agg(
            F.try_divide(F.count_if(hit), F.count_if(F.col("prediction") == 1.0)),
            F.try_divide(F.count_if(hit), F.count_if(F.col("label") == 1.0))).first()
    finally:
        rows.unpersist()
    report = [(t, d, area, i == best, *(measured if i == best else (None, None)))
              for i, ((t, d), area) in enumerate(zip(sizes, areas))]
    return spark.createDataFrame(report, _REPORT), chosen
