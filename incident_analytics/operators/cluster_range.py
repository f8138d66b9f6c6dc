"""K-means for a range of cluster counts, to choose one.

Each count starts from the centres of the one before it plus one more centre, and moving centres
to their members' means never raises the cost. So costs can be compared between counts: a larger
one never costs more because of an unlucky start.

The centres move many times, and each move is a short look at a compact table. Planning a query for
it would take longer than the look itself, so the distinct vectors are kept as blocks of numbers,
and a move is a plain map and reduce over them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from incident_analytics import schema
from incident_analytics.operators.cluster import distinct_vectors, fit_weighted

#: Share of the cost that another move of the centres may still save.
TOLERANCE = 1e-3
#: Vectors in a block of numbers.
BLOCK = 10_000

Center = tuple[float, ...]


@dataclass(frozen=True)
class Members:
    """The rows nearest to each centre: their number, their sum, and their total cost."""

    rows: np.ndarray
    sums: np.ndarray
    cost: float
    #: Cost and place of the vector whose rows add most to the cost. One more centre there saves
    #: at least that much.
    worst: tuple[float, Center]

    def __add__(self, other: Members) -> Members:
        return Members(self.rows + other.rows, self.sums + other.sums, self.cost + other.cost,
                       max(self.worst, other.worst))

    def means(self, centers: Sequence[Center]) -> list[Center]:
        """Where the members' means are; a centre without members stays in its place."""
        return [tuple(map(float, total / n)) if n else center
                for center, total, n in zip(centers, self.sums, self.rows)]


def _block(rows: Iterator[Row]) -> Iterator[np.ndarray]:
    """Rows of numbers as arrays of at most ``BLOCK`` rows."""
    return (np.array(part, dtype=float) for part in batched(rows, BLOCK))


def _nearest(block: np.ndarray, centers: np.ndarray) -> Members:
    """Assign a block's vectors (the last column is their weight); ties go to the first centre."""
    vectors, weight = block[:, :-1], block[:, -1]
    squared = np.stack([((vectors - center) ** 2).sum(axis=1) for center in centers])
    near, cost = squared.argmin(axis=0), weight * squared.min(axis=0)
    member = (near == np.arange(len(centers))[:, None]) * weight
    worst = int(cost.argmax())
    return Members(member.sum(axis=1), member @ vectors, float(cost.sum()),
                   (float(cost[worst]), tuple(map(float, vectors[worst]))))


def _members(blocks: RDD, centers: Sequence[Center]) -> Members:
    places = np.array(centers)
    return blocks.map(lambda block: _nearest(block, places)).reduce(Members.__add__)


def cluster_range(encoded: DataFrame, least: int = 2, most: int = 10,
                  features: Sequence[str] = schema.BASE_FEATURES,
                  order_feature: str = "model_year") -> DataFrame:
    """Centres, sizes and cost of k-means for every cluster count from ``least`` to ``most``.

    One row per ``k`` and ``cluster``: ``center``, ``rows`` nearest to it (ties to the lower
    cluster) and ``cost``, the sum of squared distances over all rows for that ``k``. Clusters are
    numbered by ascending ``order_feature``. Where a table has no more than ``k`` distinct vectors,
    they are the centres; an empty table gives no rows.

    The table is read once, into distinct vectors with their row counts. A task returns one small
    record per move of the centres.
    """
    order = list(features).index(order_feature)

    def numbered(centers: Sequence[Center]) -> list[Center]:
        return sorted(centers, key=lambda center: (center[order], center))

    weighted = distinct_vectors(encoded, features).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = weighted.rdd.mapPartitions(_block).persist(StorageLevel.MEMORY_AND_DISK)
    found = []
    try:
        few = [tuple(map(float, row)) for row in weighted.select(*features).take(most + 1)]
        centers: list[Center] = []
        for k in range(least, most + 1) if few else ():
            if len(few) <= k:
                centers = numbered(few)
            elif not centers:
                centers = list(fit_weighted(weighted, features, k,
                                            order_feature=order_feature).centers)
            else:
                centers = numbered([*centers, now.worst[1]])
            now = _members(blocks, centers)
            while True:
                moved = numbered(now.means(centers))
                then = _members(blocks, moved)
                if then.cost >= now.cost * (1 - TOLERANCE):
                    break
                centers, now = moved, then
            found += [(k, i, list(center), int(n), now.cost)
                      for i, (center, n) in enumerate(zip(centers, now.rows))]
    finally:
        blocks.unpersist()
        weighted.unpersist()
    return encoded.sparkSession.createDataFrame(
        found, "k int, cluster int, center array<double>, rows bigint, cost double")
