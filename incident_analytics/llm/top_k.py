"""Exact search for the rows with the highest inner products, in three phases.

The components are dealt into a few lists. A row's score is the sum of its partial scores, one from
each list, and with ``m`` lists a sum of at least ``t`` needs a partial score of at least ``t / m``
somewhere. That uniform threshold decides which rows have to be looked at:

1. Each task takes the rows leading any of its lists and returns their best sums.
2. The k-th best sum of all tasks is a safe cutoff: the answer can't lie below it. With the cutoff, a
   task collects the rows that reach the uniform threshold in some list.
3. Only their sums are resolved, and those that reach the cutoff leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.llm.vectors import (BLOCK, Vectors, parts, query_blocks, same_width, table,
                                            usable, whole)

#: Lists that the components are dealt into.
LISTS = 4
_NONE = np.iinfo(np.int64).min
_ENTRIES = "query_id bigint, id bigint, score bigint"


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partial scores of every query and row, one matrix for each list.

    Doubles hold whole numbers up to 2^53 exactly; larger products are taken in 64-bit integers.
    """
    queries, rows = same_width(queries, rows)
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest >= 2.0 ** 53:
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    columns = np.array_split(np.arange(queries.shape[1]), LISTS)
    return [queries[:, c] @ rows[:, c].T for c in columns]


def _leading_sums(lists: list[np.ndarray], own: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best sums among the rows that lead a list, for each query."""
    count = min(k + 1, lists[0].shape[1])
    leaders = np.sort(np.concatenate([np.argpartition(p, -count, axis=1)[:, -count:]
                                      for p in lists], axis=1), axis=1)
    sums = sum(np.take_along_axis(p, leaders, axis=1) for p in lists).astype(np.int64)
    # A row that leads two lists counts once, and a query never finds itself.
    sums[:, 1:][leaders[:, 1:] == leaders[:, :-1]] = _NONE
    sums[np.take_along_axis(own, leaders, axis=1)] = _NONE
    return np.sort(sums, axis=1)[:, -k:]


def _cutoffs(rows: DataFrame, queries: Vectors, k: int, scale: int) -> np.ndarray:
    """For each query a score that its ``k`` best rows reach; the lowest number with fewer rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries.ids), k), _NONE)
        for batch in batches:
            found = whole(batch, scale)
            for part in parts(len(queries.ids) if len(found.ids) else 0):
                lists = _partial_scores(queries.values[part], found.values)
                own = queries.ids[part, None] == found.ids
                both = np.concatenate([best[part], _leading_sums(lists, own, k)], axis=1)
                best[part] = np.sort(both, axis=1)[:, -k:]
        query, place = np.nonzero(best > _NONE)
        yield table([query, best[query, place]], ["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    merged = rows.mapInArrow(run, "query bigint, score bigint").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") == k).toArrow()
    cutoff = np.full(len(queries.ids), _NONE)
    cutoff[merged.column("query").to_numpy()] = merged.column("score").to_numpy()
    return cutoff


def _entries(rows: DataFrame, queries: Vectors, cutoff: np.ndarray, k: int,
             scale: int) -> DataFrame:
    """Rows whose scores reach their query's cutoff; of one batch, the best ``k`` at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole(batch, scale)
            for part in parts(len(queries.ids) if len(found.ids) else 0):
                lists = _partial_scores(queries.values[part], found.values)
                least = cutoff[part]
                # At least cutoff / LISTS, rounded down, so that no whole number is missed.
                query, row = np.nonzero(reduce(np.maximum, lists) >= (least // LISTS)[:, None])
                score = sum(p[query, row] for p in lists).astype(np.int64)
                keep = (score >= least[query]) & (queries.ids[part][query] != found.ids[row])
                query, row, score = query[keep], row[keep], score[keep]
                order = np.lexsort((row, -score, query))
                query, row, score = query[order], row[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                first = place < k
                yield table([queries.ids[part][query[first]], found.ids[row[first]], score[first]],
                            ["query_id", "id", "score"])

    return rows.mapInArrow(run, _ENTRIES)


def top_scores(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10,
               scale: int = 1024, block: int = BLOCK) -> DataFrame:
    """Each query's ``k`` rows with the highest scores: ``query_id``, ``rank``, ``id``, ``score``.

    A component ``x`` counts as ``floor(scale * x)``; the score is the inner product, which must fit
    in 64 bits. Ties go to the smaller id, and a query doesn't find rows of its own id. Where fewer
    than ``k`` rows can be compared, all are returned. Both tables have the columns ``key`` and
    ``vector``. Vectors that are null or hold a null or non-finite component take no part. A
    repeated id asks once and is found once per row. Empty tables give no rows.
    """
    candidates = usable(rows, key, vector)
    found = [_entries(candidates, part, _cutoffs(candidates, part, k, scale), k, scale)
             for part in query_blocks(usable(queries, key, vector), scale, block)]
    entries = reduce(DataFrame.unionByName, found) if found else \
        rows.sparkSession.createDataFrame([], _ENTRIES)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
