"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

The examples are a bounded sample of labelled documents of each class. Every word of the sample
is a term, weighted by TF-IDF and by how much more frequent it is in toxic examples, so that
neighbours share insults rather than subjects. All examples stand in the index: words that many
of them have as dense columns, the others as postings. A search scores every example, so the
neighbours are exact. Their votes, weighted by similarity and by how thinly their class was
sampled, are balanced against the share of toxic labels.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.texts import annotate, plain_words, struct_array
from incident_analytics.session import small_batches, work_path
from incident_analytics.sources import write_table

#: Labelled documents of each class that a model learns from at most.
SAMPLE = 10_000
NEIGHBOURS = 15
#: Share of the examples from which a word that they have gets a dense column.
COMMON = 0.05
#: Texts that are compared with the dense columns at once.
BATCH = 256
#: Examples that they are compared with at once.
COMPARED = 2048
#: Texts whose vectors a task holds at once.
HELD = 2048
#: Examples that are weighted at once.
BLOCK = 500
#: Rounding error that single-precision scores stay below.
ROUNDING = 1e-5
#: Weight of the prior among the votes.
PRIOR_VOTES = 0.1


def _word_counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words as 64-bit hashes, and how often each stands in the text."""
    counts = Counter(words)
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, counts), np.uint64, len(counts)).view(np.int64),
            np.fromiter(counts.values(), np.int32, len(counts)))


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs of an array, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _blocks(ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Runs of ``BLOCK`` examples: their part of the postings, and each posting's example."""
    for at in range(0, len(ends) - 1, BLOCK):
        edges = ends[at:at + BLOCK + 1]
        yield (slice(edges[0], edges[-1]),
               np.repeat(np.arange(at, at + len(edges) - 1), np.diff(edges)))


class ExampleIndex:
    """Labelled unit vectors; ``class_weights`` are the votes of a clean and a toxic example.

    ``words`` are the sorted hashes of all terms. Example ``i`` has the ``terms`` (positions in
    ``words``) and ``values`` from ``ends[i]`` to ``ends[i + 1]``. They are arranged by term once,
    before tasks get the index, and every value is kept in that order alone: each Python process
    that searches holds an index of its own.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, ends: np.ndarray, terms: np.ndarray,
                 values: np.ndarray, labels: list[int], keys: list, prior: float,
                 class_weights: tuple[float, float] = (1.0, 1.0)):
        self.words, self.weights = words, weights
        self.labels, self.keys = labels, keys
        self.prior, self.class_weights = prior, class_weights
        self._arrange(ends, terms, values)

    def _arrange(self, ends: np.ndarray, all_terms: np.ndarray, all_values: np.ndarray) -> None:
        """Dense columns of common terms, postings of the others."""
        size = len(self.labels)
        count = np.bincount(all_terms, minlength=len(self.words))
        common = np.flatnonzero(count > COMMON * size)
        common = common[np.argsort(-count[common], kind="stable")]
        self.column = np.full(len(self.words), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), size), np.float32)
        self.starts = np.append(0, np.cumsum(np.where(self.column < 0, count, 0)))
        self.owner = np.empty(self.starts[-1], np.min_scalar_type(size))
        self.posted = np.empty(self.starts[-1], np.float32)
        free = self.starts[:-1].copy()
        for part, owner in _blocks(ends):
            terms, values = all_terms[part], all_values[part]
            column = self.column[terms]
            dense = column >= 0
            self.dense[column[dense], owner[dense]] = values[dense]
            order = np.flatnonzero(~dense)
            order = order[np.argsort(terms[order], kind="stable")]
            different, first, sizes = np.unique(terms[order], return_index=True, return_counts=True)
            place = np.arange(len(order)) + np.repeat(free[different] - first, sizes)
            self.owner[place], self.posted[place] = owner[order], values[order]
            free[different] += sizes

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of a text's unit vector; empty without a term of the examples."""
        words, counts = _word_counts(plain_words(text))
        terms = np.searchsorted(self.words, words)
        known = terms < len(self.words)
        known[known] = self.words[terms[known]] == words[known]
        terms = terms[known]
        weights = (1 + np.log(counts[known])) * self.weights[terms]
        norm = float(np.sqrt(weights @ weights))
        return (terms, weights / norm) if norm else (terms[:0], weights[:0])

    def nearest(self, vector: tuple[np.ndarray, np.ndarray], k: int) -> list[tuple[float, int]]:
        """The ``k`` most similar examples with any similarity, as (cosine, example)."""
        return self.search([vector], k)[0]

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]],
               k: int) -> list[list[tuple[float, int]]]:
        """The nearest examples of each vector.

        Texts with the same most common words, such as those of one language, are compared
        together, and only with the dense columns that one of them has.
        """
        columns = [self.column[terms] for terms, _ in vectors]
        first = [np.sort(column[column >= 0])[:3].tolist() for column in columns]
        order = sorted(range(len(vectors)), key=first.__getitem__)
        out: list[list[tuple[float, int]]] = [[]] * len(vectors)
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            wanted = np.zeros((len(batch), len(self.dense)), np.float32)
            for row, i in zip(wanted, batch):
                row[columns[i][columns[i] >= 0]] = vectors[i][1][columns[i] >= 0]
            used = np.flatnonzero(wanted.any(axis=0))
            wanted = wanted[:, used]
            common = np.empty((len(batch), len(self.labels)), np.float32)
            for low in range(0, len(self.labels), COMPARED):  # copies few columns' parts at once
                common[:, low:low + COMPARED] = wanted @ self.dense[used, low:low + COMPARED]
            for i, scores in zip(batch, common):
                out[i] = self._best(scores, *vectors[i], k)
        return out

    def _best(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray,
              k: int) -> list[tuple[float, int]]:
        """Add the postings to the dense scores; the best examples by their exact cosines."""
        first, size = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        place = _places(first, size)
        rare = np.bincount(self.owner[place], self.posted[place] * np.repeat(weights, size),
                           minlength=len(scores))
        scores = scores + rare
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        near = np.flatnonzero((scores > 0) & (scores >= least - ROUNDING))
        column = self.column[terms]
        common = self.dense[np.ix_(column[column >= 0], near)].astype(np.float64)
        cosines = np.round(rare[near] + weights[column >= 0] @ common, 12)
        exact = list(zip(cosines.tolist(), near.tolist()))
        return sorted(exact, key=lambda x: (-x[0], x[1]))[:k]

    def score(self, near: list[tuple[float, int]]) -> tuple[float, list]:
        """The share of toxic votes among neighbours, and the keys of the examples that voted."""
        votes = [0.0, 0.0]
        for similarity, i in near:
            votes[self.labels[i]] += similarity * self.class_weights[self.labels[i]]
        return ((votes[1] + PRIOR_VOTES * self.prior) / (sum(votes) + PRIOR_VOTES),
                [self.keys[i] for _, i in near])


def _origin(words: list[bytes]) -> int:
    """A number that near copies of a text mostly share: the smallest hash of its word pairs."""
    return min((zlib.crc32(b" ".join(p)) for p in zip(words, words[1:])), default=0)


def _term_weights(terms: np.ndarray, ends: np.ndarray, labels: np.ndarray, origins: np.ndarray,
                  size: int) -> np.ndarray:
    """IDF times relevance frequency of each term, where near copies of an example count once."""
    first = np.zeros(len(labels), bool)
    first[np.unique(np.stack([labels, origins]), axis=1, return_index=True)[1]] = True
    clean, toxic = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for part, owner in _blocks(ends):
        for k, seen in enumerate((clean, toxic)):
            seen += np.bincount(terms[part][(first & (labels == k))[owner]], minlength=size)
    n0, n1 = (max(1, int((first & (labels == k)).sum())) for k in (0, 1))
    idf = np.log((n0 + n1 + 1) / np.maximum(1, clean + toxic))
    return idf * np.log2(2 + toxic / np.maximum(1, clean) * n0 / n1)


def _unit_values(terms: np.ndarray, counts: np.ndarray, ends: np.ndarray,
                 weights: np.ndarray) -> np.ndarray:
    """The weights of all postings, scaled so that each example is a unit vector."""
    out = np.zeros(len(terms), np.float32)
    for part, owner in _blocks(ends):
        values = (1 + np.log(counts[part])) * weights[terms[part]]
        if len(values):
            owner -= owner[0]
            norms = np.sqrt(np.bincount(owner, values * values))
            out[part] = values / np.where(norms > 0, norms, 1)[owner]
    return out


def fit_examples(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ExampleIndex:
    """Weight the words of the examples and index them all.

    ``labels`` has ``key`` and ``label``, 1 for toxic. At most ``SAMPLE`` documents of each
    class, chosen by a hash of their key, are examples. The prior comes from all labels, and a
    class of which fewer documents were taken has heavier votes, so that scores don't depend on
    the sample's sizes.
    """
    known = labels.select(labels[f"`{key}`"].alias("key"),
                          labels[f"`{label}`"].cast("int").alias("label"))
    known = known.where("key is not null and label in (0, 1)").distinct()
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    totals = [sizes.get(k, 0) for k in (0, 1)]
    taken = [min(n, SAMPLE) for n in totals]
    scale = sum(taken) / max(1, sum(totals))
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("key"), "key").limit(SAMPLE)
             for k in (0, 1)]
    rows = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
    sample = rows.join(F.broadcast(parts[0].unionByName(parts[1])), "key").orderBy("key", "label")

    def words(texts: list[bytes]) -> pa.StructArray:
        found = [(_origin(x), *_word_counts(x)) for x in map(plain_words, texts)]
        return struct_array(
            origin=pa.array([f[0] for f in found], pa.int64()),
            words=pa.array([f[1] for f in found], pa.list_(pa.int64())),
            counts=pa.array([f[2] for f in found], pa.list_(pa.int32())))

    found = annotate(sample, "text", words,
                     "struct<origin:bigint,words:array<bigint>,counts:array<int>>",
                     ["key", "label"]).select(
        F.col("record.key").cast("string").alias("name"), "record.label", "result.*").toArrow()
    ends = np.append(0, np.cumsum(pc.list_value_length(found["words"]).to_numpy()))
    classes, origins, names = (found[c].to_numpy() for c in ("label", "origin", "name"))
    counts = pc.list_flatten(found["counts"]).to_numpy()
    hashes = pc.list_flatten(found["words"])
    del found
    words, terms = _numbered(hashes)
    del hashes
    weights = _term_weights(terms, ends, classes.astype(np.int64), origins, len(words))
    return ExampleIndex(words, weights, ends, terms, _unit_values(terms, counts, ends, weights),
                        classes.tolist(), names.tolist(), (totals[1] + 1) / (sum(totals) + 2),
                        tuple(n / max(1, m) * scale for n, m in zip(totals, taken)))


def _numbered(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words in order, and each word's position among them."""
    distinct = np.sort(pc.unique(words).to_numpy())
    return distinct, np.concatenate([np.zeros(0, np.int32)] + [
        np.searchsorted(distinct, chunk.to_numpy()).astype(np.int32) for chunk in words.chunks])


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Score every document.

    Returns ``record`` (the ``keep`` columns) and ``result`` with ``score``, the calibrated
    share of toxic votes from 0 to 1, and ``evidence``, the keys of the examples that voted.
    Texts without any word of the examples, null and empty ones too, score the prior, the share
    of toxic labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def compute(texts: list[bytes]) -> pa.StructArray:
        examples = shared.value
        found = []
        for at in range(0, len(texts), HELD):
            near = examples.search([examples.vector(x) for x in texts[at:at + HELD]], NEIGHBOURS)
            found += [examples.score(x) for x in near]
        return struct_array(score=pa.array([f[0] for f in found], pa.float64()),
                            evidence=pa.array([f[1] for f in found], pa.list_(pa.string())))

    return annotate(docs, text, compute, "struct<score:double,evidence:array<string>>", keep)


def clean_documents(docs: DataFrame, index: ExampleIndex, threshold: float = 0.3,
                    text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their own columns."""
    scored = score_toxicity(docs, index, text)
    clean = scored.where(F.col("result.score") < threshold).select("record.*")
    with small_batches(docs.sparkSession):
        return write_table(clean, work_path(docs.sparkSession, "clean"))
