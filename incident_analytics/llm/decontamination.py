"""Benchmark decontamination: find passages of test items in training documents.

Each Arrow batch of documents is one shard with its own FM-index over word ids. All windows of
the test items are searched in it together by backward search; occurrences are located by
sampled suffix positions and merged into spans of words to remove.

Words that no test item has can't lie in an occurrence. A run of other words shorter than the
shortest window can't hold one either, so only the remaining runs enter the index, each closed
by a separator of its own. That leaves every occurrence in place.

The test items are handled in blocks of a fixed number of words. What is sent to the tasks is
one block, whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.fm_index import FMIndex
from incident_analytics.llm.texts import column_bytes, plain_words
from incident_analytics.session import checkpoint_dir

WINDOW_WORDS = 10
BLOCK_WORDS = 500_000
SHARD_WORDS = 2_000_000

SPANS = "array<struct<start:bigint,stop:bigint>>"


class Phrases:
    """The distinct windows of a block of test items, as rows of word ids."""

    def __init__(self, items: list[tuple[object, bytes]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                   for w in plain_words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[start:start + window]), set()).add(item)
        self.rows = np.zeros((len(found), window), dtype=np.int64)
        for row, ids in enumerate(found):
            self.rows[row, window - len(ids):] = ids
        self.lengths = (self.rows > 0).sum(axis=1)
        self.items = [tuple(x) for x in found.values()]
        self.shortest = int(self.lengths.min()) if len(found) else 0

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence in ``ids``, where 0 is any other word."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        starts, stops = starts[long], stops[long]
        if not len(starts) or not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = stops - starts + 1
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
        symbols = ids[np.minimum(places, len(ids) - 1)]
        symbols[ends - 1] = len(self.vocabulary) + 1 + np.arange(len(ends))
        index = FMIndex(symbols)
        low, high = index.search(self.rows)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return phrase, places[index.locate(rows)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _shards(texts: list[bytes], vocabulary: dict[bytes, int], most: int):
    """Documents of a batch in groups of about ``most`` words, with their word ids."""
    first, ids, bounds = 0, [], [0]
    for at, text in enumerate(texts):
        words = plain_words(text)
        ids.append(np.fromiter(map(vocabulary.get, words, [0] * len(words)), np.int64, len(words)))
        bounds.append(bounds[-1] + len(words) + 1)
        if bounds[-1] >= most or at == len(texts) - 1:
            yield first, np.array(bounds), np.concatenate([np.append(x, 0) for x in ids])
            first, ids, bounds = at + 1, [], [0]


def _mark(frame: DataFrame, phrases: Phrases) -> DataFrame:
    """Add a block's occurrences to ``spans`` and ``items``."""
    shared = frame.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            texts = column_bytes(batch.column("text"))
            spans = [[(s["start"], s["stop"]) for s in x] for x in batch.column("spans").to_pylist()]
            items = [set(x) for x in batch.column("items").to_pylist()]
            counts = np.zeros(len(texts), dtype=np.int64)
            for first, bounds, ids in _shards(texts, block.vocabulary, SHARD_WORDS):
                counts[first:first + len(bounds) - 1] = np.diff(bounds) - 1
                phrase, place = block.occurrences(ids)
                owner = np.searchsorted(bounds, place, side="right") - 1
                begin = place - bounds[owner]
                for p, doc, start in zip(phrase.tolist(), owner.tolist(), begin.tolist()):
                    spans[first + doc].append((start, start + int(block.lengths[p])))
                    items[first + doc].update(block.items[p])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["n_words"] = pa.array(counts)
            columns["spans"] = pa.array(
                [[{"start": a, "stop": b} for a, b in _merged(x)] for x in spans],
                batch.schema.field("spans").type)
            columns["items"] = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return frame.mapInArrow(run, frame.schema)


def _blocks(benchmark: DataFrame, item: str, text: str, most: int):
    """The test items in blocks of about ``most`` words; one block at a time is held."""
    block, words = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator()
    for name, value in rows:
        value = (value or "").encode()
        block.append(("" if name is None else name, value))
        words += len(plain_words(value))
        if words >= most:
            yield block
            block, words = [], 0
    if block or not words:
        yield block


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    item: str = "item_id", item_text: str = "text",
                    keep: list[str] | None = None, window: int = WINDOW_WORDS,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where windows of test items occur in the documents.

    Returns one row per document: ``record`` (a struct of the ``keep`` columns, all by
    default), ``n_words``, ``spans`` (word ranges to remove, merged, in order) and ``items``
    (the items found, as sorted strings; an item without an id counts as the item ``''``).
    An item with fewer words than ``window`` is one window; one without words has none. Null
    and empty documents have no words and no spans. Repeated rows are handled one by one.
    """
    names = list(docs.columns if keep is None else keep)
    frame = docs.select(
        F.struct(*[docs[f"`{n}`"] for n in names]).alias("record"),
        docs[f"`{text}`"].alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    previous = None
    for block in _blocks(benchmark, item, item_text, block_words):
        if previous is not None:
            checkpoint_dir(docs.sparkSession)
            frame = previous.checkpoint()
        previous = frame = _mark(frame, Phrases(block, window))
    return frame.drop("text")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no window of any test item, with their own columns."""
    found = benchmark_spans(docs, benchmark, text)
    return found.where(F.size("spans") == 0).select("record.*")
