"""Fitted models kept in a folder: fitted once, then loaded by every job that names the folder.

A model counts as stored once the small table beside it is committed, so a run that stopped
while writing leaves nothing that a later run would load. Nothing is replaced or deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from incident_analytics.operators.cluster import Clustering
from incident_analytics.sources.attempts import read_committed, write_attempt

_CARDS = "cards"


def save_centers(spark: SparkSession, fitted: Clustering, path: str) -> None:
    """Store the centres as a table ``(cluster, position, feature, value, order_feature)``."""
    rows = [(i, p, name, value, fitted.order_feature)
            for i, center in enumerate(fitted.centers)
            for p, (name, value) in enumerate(zip(fitted.features, center))]
    write_attempt(spark.createDataFrame(
        rows, "cluster int, position int, feature string, value double, order_feature string"),
        path)


def load_centers(spark: SparkSession, path: str) -> Clustering | None:
    """Centres stored by ``save_centers``, or None when there are none yet."""
    stored = read_committed(spark, path)
    rows = stored.orderBy("cluster", "position").collect() if stored is not None else []
    if not rows:
        return None
    k = max(r["cluster"] for r in rows) + 1
    features = tuple(r["feature"] for r in rows if r["cluster"] == 0)
    centers = tuple(tuple(r["value"] for r in rows if r["cluster"] == i) for i in range(k))
    return Clustering(features, centers, rows[0]["order_feature"], 0, float("nan"))


def stored_clustering(spark: SparkSession, path: str | None,
                      fit: Callable[[], Clustering]) -> Clustering:
    """The centres stored at ``path``; without any, those of ``fit``, stored there first.

    Without a path the model is fitted and not kept.
    """
    if path is None:
        return fit()
    stored = load_centers(spark, path)
    if stored is None:
        fitted = fit()
        save_centers(spark, fitted, path)
        # A table without rows has no centres to load.
        stored = load_centers(spark, path) or fitted
    return stored


def save_forest(spark: SparkSession, model: RandomForestClassificationModel, path: str) -> None:
    """Store ``model`` at ``path``, which must not hold a forest yet."""
    if read_committed(spark, posixpath.join(path, _CARDS)) is not None:
        raise ValueError(f"{path} already holds a forest")
    name = f"forest-{uuid.uuid4().hex}"
    model.write().save(posixpath.join(path, name))
    write_attempt(spark.createDataFrame([(name,)], "model string"), posixpath.join(path, _CARDS))


def load_forest(spark: SparkSession, path: str) -> RandomForestClassificationModel | None:
    """The forest stored at ``path``, or None."""
    card = read_committed(spark, posixpath.join(path, _CARDS))
    if card is None:
        return None
    return RandomForestClassificationModel.load(posixpath.join(path, card.first()["model"]))


def stored_forest(spark: SparkSession, path: str | None,
                  fit: Callable[[], RandomForestClassificationModel]
                  ) -> RandomForestClassificationModel:
    """The forest stored at ``path``; without one, that of ``fit``, stored there first."""
    stored = None if path is None else load_forest(spark, path)
    if stored is None:
        stored = fit()
        if path is not None:
            save_forest(spark, stored, path)
    return stored
