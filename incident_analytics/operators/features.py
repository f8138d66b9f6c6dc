"""Feature vectors: code columns as double arrays, ML vectors, and the stacked index rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema


def feature_array(columns: Sequence[str]) -> Column:
    """The named numeric columns as one ``array<double>``, in the given order, unscaled."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def feature_vector(columns: Sequence[str]) -> Column:
    """The named numeric columns as a dense ML vector, for ``pyspark.ml`` estimators."""
    return array_to_vector(feature_array(columns))


def assemble(encoded: DataFrame, columns: Sequence[str] = schema.BASE_FEATURES,
             keep: Sequence[str] = ("stop_id", "charge"), out: str = "features") -> DataFrame:
    """``keep`` columns and the feature array ``out`` built from ``columns``."""
    return encoded.select(*keep, feature_array(columns).alias(out))


def index_vectors(indexed: DataFrame, columns: Sequence[str] = schema.DICTIONARY_COLUMNS,
                  keep: Sequence[str] = ("stop_id", "charge")) -> DataFrame:
    """Each ``<column>_index`` wrapped as a one-element array ``<column>_vec``."""
    return indexed.select(*keep, *[F.array(F.col(f"{c}_index").cast("double"))
                                   .alias(f"{c}_vec") for c in columns])


def stack_indices(indexed: DataFrame, columns: Sequence[str] = schema.DICTIONARY_COLUMNS,
                  keep: Sequence[str] = ("stop_id", "charge")) -> DataFrame:
    """One row per input row and index column: ``source`` (the column) and ``value``.

    N rows give ``len(columns) * N`` rows; the unpivot is a narrow expand, no shuffle.
    """
    renamed = indexed.select(*keep, *[F.col(f"{c}_index").cast("double").alias(c)
                                      for c in columns])
    return renamed.unpivot(list(keep), list(columns), "source", "value")


def union_vectors(features: DataFrame, stacked: DataFrame,
                  keep: Sequence[str] = ("stop_id", "charge"),
                  base_source: str = "base") -> DataFrame:
    """Bag union of the feature arrays (source ``base_source``) and the stacked indices as
    one-element arrays; duplicates stay."""
    base = features.select(*keep, F.lit(base_source).alias("source"),
                           F.col("features").alias("values"))
    single = stacked.select(*keep, "source", F.array(F.col("value")).alias("values"))
    return base.unionByName(single)
