"""Best-fit packing of token sequences with certified bin counts.

Documents are cut into pieces of at most the sequence length, and pieces are dealt into groups
of bounded size. Each group is packed best-fit decreasing in one task. Dual feasible functions
give a lower bound of the sequences that its pieces need: where the packing meets the bound it
is certified, and only its emptiest sequence is reopened. Where it doesn't, every sequence with
free room is. Reopened pieces of all groups are dealt anew and packed again, until one group
is left or a round no longer saves a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.tokens import TokenEncoder
from incident_analytics.session import small_batches, work_path
from incident_analytics.sources import write_table

#: Tokens and pieces that one group holds at most on average.
GROUP_TOKENS = 60_000_000
GROUP_PIECES = 400_000


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that the pieces need at least.

    For every threshold k up to half the capacity, pieces longer than ``capacity - k`` count as
    full, pieces shorter than k as nothing and others by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    volume = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    k = np.arange(0, capacity // 2 + 1)
    large = number[-1] - number[capacity - k]
    middle = volume[capacity - k] - np.where(k > 0, volume[np.maximum(k - 1, 0)], 0)
    return int(np.max(large + -(-middle // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of every piece, and the load of every bin."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    loads: list[int] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some bin has r tokens of room
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, chosen = capacity, len(loads)
            loads.append(0)
        place[at], offset[at] = chosen, capacity - left
        loads[chosen] += length
        if left > length:
            room[left - length].append(chosen)
            free |= 1 << (left - length)
    return place, offset, np.array(loads, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces (``piece_key``, unique, and ``length`` from 1 to ``capacity``).

    Returns ``piece_key``, ``sequence_id`` and ``offset``. An empty table stays empty.
    """

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "piece_key"], ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets, loads = best_fit(lengths, capacity)
        open_bins = loads < capacity
        if len(loads) == lower_bound(lengths, capacity):
            open_bins &= np.arange(len(loads)) == np.argmin(loads)
        return pd.DataFrame({
            "piece_key": group["piece_key"], "length": lengths,
            "sequence_id": group["deal"] * (1 << 24) + bins, "offset": offsets,
            "reopened": open_bins[bins]})

    spark, placed, pool, before, turn = pieces.sparkSession, None, pieces, None, 0
    while True:
        tokens, count = pool.agg(F.sum("length"), F.count("*")).first()
        groups = max(1, -(-(tokens or 0) // GROUP_TOKENS), -(-count // GROUP_PIECES))
        dealt = pool.select("piece_key", "length", (
            F.lit(turn << 20) + F.pmod(F.xxhash64("piece_key", F.lit(turn)), F.lit(groups))
        ).alias("deal"))
        packed = write_table(dealt.groupBy("deal").applyInPandas(
            place, "piece_key bigint, length bigint, sequence_id bigint, offset bigint, "
                   "reopened boolean"), work_path(spark, "packed"))
        used = packed.where("offset = 0").count()
        last = groups == 1 or (before is not None and used >= before)
        kept = packed if last else packed.where(~F.col("reopened"))
        placed = kept if placed is None else placed.unionByName(kept)
        if last:
            return placed.select("piece_key", "sequence_id", "offset")
        pool = packed.where("reopened")
        before, turn = pool.where("offset = 0").count(), turn + 1


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                    text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Token pieces of every document: ``record``, ``piece``, ``start``, ``length``,
    ``ids_crc32``. The last pieces are full; the first one holds the rest."""
    names = list(docs.columns if keep is None else keep)
    frame = docs.select(F.struct(*[docs[f"`{n}`"] for n in names]).alias("record"),
                        docs[f"`{text}`"].alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.load(tokenizer)
        for batch in batches:
            rows, cuts = [], []
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for row, ids in enumerate(encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append(row)
                    cuts.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = np.array(cuts, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(columns[:, 0].astype(np.int32)), *map(pa.array, columns[:, 1:].T)],
                ["record", "piece", "start", "length", "ids_crc32"])

    schema = (frame.select("record").schema.add("piece", "integer").add("start", "long")
              .add("length", "long").add("ids_crc32", "long"))
    return frame.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Pack whole documents, each closed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``record`` (the ``keep`` columns), ``piece``, ``start`` (tokens
    of the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Null
    and empty texts are one piece with the end id alone. Repeated rows are packed one by one.
    """
    pieces = document_pieces(docs, tokenizer, capacity, end_id, text, keep)
    with small_batches(docs.sparkSession):
        pieces = write_table(pieces.withColumn("piece_key", F.monotonically_increasing_id()),
                             work_path(docs.sparkSession, "pieces"))
    return pieces.join(pack(pieces, capacity), "piece_key").drop("piece_key")
