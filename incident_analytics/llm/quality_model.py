"""Regularised quadratic discriminant over document statistics.

Each document becomes a dozen transformed statistics. Class means and covariances come from
sums that Spark combines on the map side; each covariance is shrunk towards its diagonal and
the pooled variances. A score is the logistic of the difference of the two log densities,
whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from incident_analytics.llm.texts import annotate, struct_array
from incident_analytics.session import work_path
from incident_analytics.sources import write_table

SHRINKAGE = 0.1
#: Standard deviation below which a statistic isn't trusted to tell the classes apart.
LEAST_SPREAD = 0.05

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\x0b\x0c\r"
_SENTENCE = b".,;:!?'\"()-"
STATISTICS = ("words", "word_length", "distinct_words", "distinct_lines", "upper", "digits",
              "symbols", "exclamations", "full_stops", "line_words", "common_word")


def _share(text: bytes, drop: bytes, size: int) -> float:
    return (len(text) - len(text.translate(None, drop))) / size


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text; all zero without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, count = len(text), len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    symbols = len(text.translate(None, _LETTERS + _DIGITS + _SPACE + _SENTENCE))
    return [np.log1p(count), np.log(size / count), np.log(len(counts)) / np.log(count + 1),
            len(set(lines)) / len(lines), np.sqrt(_share(text, _UPPER, size)),
            np.sqrt(_share(text, _DIGITS, size)), np.sqrt(symbols / size),
            np.sqrt(text.count(b"!") / count), np.sqrt(text.count(b".") / count),
            np.log1p(count / len(lines)), max(counts.values()) / count]


@dataclass
class Discriminant:
    """Two Gaussian classes; ``constant`` is the score where a class has too few rows."""

    constant: float | None
    offset: float = 0.0
    means: tuple[np.ndarray, ...] = ()
    whiten: tuple[np.ndarray, ...] = ()  # inverse Cholesky factors

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        far = [(((rows - mean) @ factor.T) ** 2).sum(axis=1)
               for mean, factor in zip(self.means, self.whiten)]
        return self.offset + 0.5 * (far[0] - far[1])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def fit_discriminant(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows of ``statistics`` (an array) and ``label`` (0 or 1)."""
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = examples.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    sums = {int(row["label"]): row for row in rows}
    counts = [sums[k]["n"] if k in sums else 0 for k in (0, 1)]
    if min(counts) <= d:
        return Discriminant((counts[1] + 1) / (sum(counts) + 2))
    means, scatter = [], []
    for k, n in enumerate(counts):
        mean = np.array([sums[k][f"s{i}"] for i in range(d)]) / n
        second = np.zeros((d, d))
        for i, j in pairs:
            second[i, j] = second[j, i] = sums[k][f"p{i}_{j}"] / n
        means.append(mean)
        scatter.append(second - np.outer(mean, mean))
    pooled = np.diag(sum(n * np.diag(s) for n, s in zip(counts, scatter)) / sum(counts))
    factors, offset = [], float(np.log(counts[1] / counts[0]))
    for sign, own in zip((1, -1), scatter):
        cov = ((1 - shrinkage) * own + shrinkage * (np.diag(np.diag(own)) + pooled) / 2
               + LEAST_SPREAD ** 2 * np.eye(d))
        factor = np.linalg.cholesky(cov)
        offset += sign * float(np.log(np.diag(factor)).sum())
        factors.append(np.linalg.inv(factor))
    return Discriminant(None, offset, tuple(means), tuple(factors))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """Score every document with a discriminant fitted on its labelled ones.

    ``labels`` has ``key`` and ``label``; rows without either are ignored. Returns ``record``
    (the ``keep`` columns, which must hold ``key``) and ``score``, the probability of label 1.
    Null and empty texts have statistics of zero. With too few labels of a class, every
    score is the share of label 1.
    """
    def compute(texts: list[bytes]) -> pa.StructArray:
        return struct_array(statistics=pa.array(
            [statistics(x) for x in texts], pa.list_(pa.float64())))

    measured = write_table(
        annotate(docs, text, compute, "struct<statistics:array<double>>", keep)
        .select("record", "result.statistics"), work_path(docs.sparkSession, "statistics"))
    known = labels.select(labels[f"`{key}`"].alias("key"),
                          labels[f"`{label}`"].cast("int").alias("label"))
    model = fit_discriminant(measured.join(known, F.col(f"record.`{key}`") == F.col("key"))
                             .select("statistics", "label"))

    @F.pandas_udf(DoubleType())
    def score(rows):
        import pandas as pd
        return pd.Series(model.scores(np.stack(rows.to_numpy())), dtype="float64")

    return measured.select("record", score("statistics").alias("score"))
