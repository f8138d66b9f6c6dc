"""Hard negatives for contrastive training: rows of another label that score nearly as high as an
anchor's positives.

Scores are exact. The whole-number vectors are multiplied modulo a few small primes, where single
precision makes no rounding errors, and the signed scores are put together again by the Chinese
remainder theorem.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.llm.vectors import (BLOCK, Vectors, parts, query_blocks, same_width, table,
                                            usable, whole)

#: Whole numbers that single precision holds without gaps.
_EXACT = 2 ** 24
_POSITIVES = "anchor_id bigint, positive_id bigint, positive_score bigint"
_TRIPLES = _POSITIVES + ", negative_id bigint, negative_score bigint"


def primes_for(width: int, largest: int) -> list[int]:
    """Primes whose product exceeds twice ``largest``, each small enough for vectors of ``width``.

    Residues lie within half a prime of zero, so the sum of ``width`` products stays exact.
    """
    found: list[int] = []
    candidate = isqrt(4 * _EXACT // max(width, 1))
    while prod(found) <= 2 * largest:
        if candidate < 3:
            raise ValueError("scores are too large for vectors of this width")
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
        candidate -= 1
    return found


def exact_scores(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of the whole-number rows of two matrices, as 64-bit integers."""
    one, other = same_width(one, other)
    width = one.shape[1]
    largest = width * int(np.abs(one).max(initial=0)) * int(np.abs(other).max(initial=0))
    if largest >= 2 ** 62:
        raise ValueError("scores don't fit in 64 bits")
    score, step = np.zeros((len(one), len(other)), np.int64), 1
    for prime in primes_for(width, largest):
        near = [(m - prime * np.rint(m / prime)).astype(np.float32) for m in (one, other)]
        residue = (near[0] @ near[1].T).astype(np.int64)
        # The next digit makes the number agree with this residue and keeps the earlier ones.
        score += step * ((residue - score) % prime * pow(step, -1, prime) % prime)
        step *= prime
    return np.where(score > step // 2, score - step, score)


def _ranked(scores: np.ndarray) -> np.ndarray:
    """Scores and columns in one number each: higher scores are larger, and so are earlier columns
    of equal scores."""
    return scores * scores.shape[1] + np.arange(scores.shape[1])[::-1]


def _unranked(keys: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and columns that ``_ranked`` put into ``keys``."""
    return keys // columns, columns - 1 - keys % columns


def _positives(rows: DataFrame, anchors: Vectors, count: int, scale: int) -> pa.Table:
    """The ``count`` best other rows of each anchor's label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole(batch, scale)
            for part in parts(len(anchors.ids) if len(found.ids) else 0):
                ids = anchors.ids[part]
                alike = (anchors.labels[part, None] == found.labels) & (ids[:, None] != found.ids)
                lowest = np.iinfo(np.int64).min
                keys = np.where(alike, _ranked(exact_scores(anchors.values[part], found.values)),
                                lowest)
                few = min(count, keys.shape[1])
                keys = np.partition(keys, -few, axis=1)[:, -few:]
                anchor, place = np.nonzero(keys > lowest)
                score, column = _unranked(keys[anchor, place], len(found.ids))
                yield table([ids[anchor], found.ids[column], score],
                            ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return rows.mapInArrow(run, _POSITIVES).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= count).drop("rank").dropDuplicates(["anchor_id", "positive_id"]).orderBy(
        "anchor_id").toArrow()


def _negatives(rows: DataFrame, anchors: Vectors, positives: pa.Table, window: tuple[int, int],
               count: int, scale: int) -> DataFrame:
    """For each positive, the best ``count`` rows of other labels in its window, from each batch."""
    owner, ids, scores = (positives.column(c).to_numpy() for c in (
        "anchor_id", "positive_id", "positive_score"))
    # Whole scores from low to high lie in the window.
    low, high = -(-window[0] * scores // 100), window[1] * scores // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole(batch, scale)
            columns = len(found.ids)
            for part in parts(len(anchors.ids) if columns else 0):
                keys = _ranked(exact_scores(anchors.values[part], found.values))
                parted = anchors.labels[part, None] != found.labels
                chosen = []
                for anchor, line, other in zip(anchors.ids[part], keys, parted):
                    line = np.sort(line[other])
                    mine = slice(*np.searchsorted(owner, [anchor, anchor + 1]))
                    ends = np.searchsorted(line, (high[mine] + 1) * columns)
                    starts = np.searchsorted(line, low[mine] * columns)
                    chosen += [(place, line[max(start, end - count):end]) for place, start, end in
                               zip(range(mine.start, mine.stop), starts, ends) if start < end]
                if chosen:
                    place = np.repeat([p for p, _ in chosen], [len(k) for _, k in chosen])
                    score, column = _unranked(np.concatenate([k for _, k in chosen]), columns)
                    yield table([owner[place], ids[place], scores[place], found.ids[column], score],
                                ["anchor_id", "positive_id", "positive_score", "negative_id",
                                 "negative_score"])

    return rows.mapInArrow(run, _TRIPLES)


def hard_negatives(rows: DataFrame, anchors: DataFrame, key: str, vector: str, label: str,
                   positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256, block: int = BLOCK) -> DataFrame:
    """Triples of an anchor, one of its positives and a hard negative, ranked per positive.

    An anchor's positives are its best ``positives`` other rows of the same label. Their hard
    negatives are the best ``negatives`` rows of other labels that score from ``window[0]`` to
    ``window[1]`` per cent of the positive's score. Scores are inner products of components taken as
    ``floor(scale * x)``. Higher ones come first, and ties go to the smaller id. A positive with a
    score below 0 has an empty window.

    Both tables have the columns ``key``, ``vector`` and ``label``. Rows with a null among them, or
    a null or non-finite component, take no part. A repeated id is an anchor once and a candidate
    once per row; found twice among the positives, it is used once. Empty tables give no rows.
    """
    candidates = usable(rows, key, vector, label)
    found = [_negatives(candidates, part, _positives(candidates, part, positives, scale), window,
                        negatives, scale)
             for part in query_blocks(usable(anchors, key, vector, label), scale, block)]
    triples = reduce(DataFrame.unionByName, found) if found else \
        rows.sparkSession.createDataFrame([], _TRIPLES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return triples.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score")
