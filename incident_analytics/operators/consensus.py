"""One row per group from rows that may disagree: each field takes its most frequent value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filled(column: str) -> Column:
    """The value, or NULL where it is empty or made only of spaces."""
    return F.when(F.trim(column) != "", F.col(column))


def settle(rows: DataFrame, group: str, item: str, fields: Sequence[str],
           counts: Sequence[Column] = ()) -> DataFrame:
    """``group``, each of ``fields`` settled over the group's items, then ``counts``.

    Rows equal in ``group`` and ``item`` are copies and count once. A field takes the value held
    by most items, ties going to the first in code-point order; NULLs and blanks don't vote, and
    a field without votes is NULL. ``counts`` are named aggregates over the items.

    Copies go before the first shuffle, and votes are counted there too, so neither a row
    repeated a billion times nor a group with many items is gathered in one task as rows.
    """
    items = rows.dropDuplicates([group, item])
    votes = [F.mode(filled(f), deterministic=True).alias(f) for f in fields]
    return items.groupBy(group).agg(*votes, *counts)
