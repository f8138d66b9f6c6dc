"""Row selection on computed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, condition: Column,
                   columns: Sequence[Column] | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns`` (all by default).

    Catalyst pushes a filter below the projection that computes its column and inlines the
    expression, so an expensive column (split fields, encoded codes, distances) would be
    computed once in the filter and again in the projection, and filters get no common
    subexpression elimination. Emitting the kept row through a generator evaluates the
    condition on the already computed columns, in the same pipelined stage.
    """
    cols = list(columns) if columns is not None else [F.col(c) for c in df.columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
