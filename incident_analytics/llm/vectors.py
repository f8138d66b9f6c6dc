"""Whole-number vectors for searches that compare a set of queries with every row.

Queries travel to the tasks in blocks of a fixed size, so a broadcast never grows with the table,
and each block meets every row once per pass. Rows come as Arrow batches and leave as short lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries in a block, and queries whose scores a task holds at a time.
BLOCK = 16_384
AT_ONCE = 256


@dataclass(frozen=True)
class Vectors:
    """Ids, whole-number components (as doubles, one row per id) and labels, if any."""

    ids: np.ndarray
    values: np.ndarray
    labels: np.ndarray | None = None


def usable(rows: DataFrame, key: str, vector: str, label: str | None = None) -> DataFrame:
    """Columns ``id``, ``vector`` and, if named, ``label`` of the rows that can be compared.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    """
    columns = [F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias(
        "vector")] + ([F.col(label).cast("bigint").alias("label")] if label else [])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(*columns).where(F.col("vector").isNotNull() & finite)
    return found.dropna(subset=[c for c in found.columns if c != "vector"])


def whole(batch: pa.RecordBatch | pa.Table, scale: int) -> Vectors:
    """The rows of a batch in ascending id order, each component ``x`` as ``floor(scale * x)``.

    Shorter vectors are filled up with zeros, which changes no inner product.
    """
    lists = batch.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(sizes), int(sizes.max(initial=0))))
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = np.floor(
        lists.flatten().to_numpy(zero_copy_only=False) * scale)
    ids = batch.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    labels = batch.column("label").to_numpy()[order] if "label" in batch.schema.names else None
    return Vectors(ids[order], filled[order], labels)


def same_width(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(one.shape[1], other.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, other))


def query_blocks(queries: DataFrame, scale: int, size: int = BLOCK) -> Iterator[Vectors]:
    """The queries in ascending id order, at most ``size`` at a time. A repeated id asks once."""
    queries = queries.dropDuplicates(["id"])
    after = None
    while True:
        rest = queries if after is None else queries.where(F.col("id") > after)
        block = rest.orderBy("id").limit(size).toArrow()
        if not block.num_rows:
            return
        found = whole(block, scale)
        yield found
        if block.num_rows < size:
            return
        after = int(found.ids[-1])


def parts(count: int, size: int = AT_ONCE) -> Iterator[slice]:
    """Slices of at most ``size`` that cover ``count`` rows."""
    return (slice(start, start + size) for start in range(0, count, size))


def table(columns: Sequence[np.ndarray], names: Sequence[str]) -> pa.RecordBatch:
    """A batch of whole-number columns."""
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(names))
