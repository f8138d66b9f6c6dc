"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Near words are found by an index of variable-length grams. Grams start with two characters and grow
while they are frequent, so no gram's list holds a large share of the words. One edit can affect only
the grams that reach over its place. So two near words share all but a few of their grams, and a word
has to be looked up only by its rarest grams: one more than an edit can affect.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.llm.texts import column_bytes
from incident_analytics.session import work_path
from incident_analytics.sources import write_table

#: Lengths of the shortest and longest grams.
SHORTEST, LONGEST = 2, 4
#: A gram is frequent if it starts at more than this share of all places, which also bounds the
#: number of frequent grams of each length.
FREQUENT = 1 / 2000
#: Words that a task counts before it passes the counts on.
HELD = 200_000
# Stands for the end of a word in its grams, so that they show where it ends.
_END = "\0"

_WORDS = re.compile("[a-zÀ-ÿ]+")


def letter_words(text: bytes) -> list[str]:
    """Runs of Latin letters (A to Z, and U+00C0 to U+00FF), with A-Z in lower case."""
    return _WORDS.findall(text.lower().decode("utf-8", "replace"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; null texts have none.

    Tasks count whole batches at a time, so a word that fills a third of all texts is one row of a
    task's counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                ["word", "n"])

        for batch in batches:
            for value in column_bytes(batch.column(0)):
                counts.update(letter_words(value))
                if len(counts) > HELD:
                    yield flush()
                    counts.clear()
        yield flush()

    return docs.select(docs[f"`{text}`"]).mapInArrow(run, "word string, n bigint").groupBy(
        "word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Grams that start at more than ``FREQUENT`` of all places in the words' texts.

    Each length has at most ``1 / FREQUENT`` of them, so the set has a fixed bound.
    """
    padded = F.concat("word", F.lit(_END * LONGEST))
    places = words.select(padded.alias("word"), F.explode(
        F.sequence(F.lit(1), F.length("word"))).alias("place"))
    grams = places.select(F.inline(F.array(*[
        F.struct(F.substring("word", F.col("place"), F.lit(size)).alias("gram"))
        for size in range(SHORTEST, LONGEST + 1)])))
    total = places.agg(F.count("*")).scalar()
    found = grams.groupBy("gram").agg(F.count("*").alias("places")).where(
        F.col("places") > total * FREQUENT)
    return frozenset(row["gram"] for row in found.collect())


def word_grams(word: str, frequent: frozenset[str]) -> list[tuple[int, str]]:
    """The gram starting at each place of a word: the shortest one that isn't frequent."""
    text, grams = word + _END * LONGEST, []
    for start in range(len(word)):
        size = SHORTEST
        while size < LONGEST and text[start:start + size] in frequent:
            size += 1
        grams.append((start, text[start:start + size]))
    return grams


def affected(grams: list[tuple[int, str]]) -> int:
    """The largest number of a word's grams that one edit can affect: those over one place."""
    return max(sum(start <= place < start + len(gram) for start, gram in grams)
               for place in range(len(grams) + 1))


def lookup_grams(word: str, frequent: frozenset[str]) -> list[tuple[int, str]]:
    """A word's rarest grams with their places. Near words look up one of them together.

    At most ``affected`` of the grams are lost by an edit, so the first one that both words keep is
    among the first ``affected + 1`` of each, in any order that is the same for all words: here by
    hash, with frequent grams last. Words must be longer than the longest gram.
    """
    grams = word_grams(word, frequent)
    return sorted(grams, key=lambda found: (found[1] in frequent, crc32(found[1].encode()),
                                            found[1], found[0]))[:affected(grams) + 1]


def letter_parity(word: str) -> int:
    """One bit for each letter, set where the word has an odd number of them.

    One edit changes at most two bits. Some rare letters share a bit, which changes nothing in that.
    """
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character.

    Returns ``word``, ``n``, ``near`` and ``near_n`` in both directions. ``words`` has one row per
    ``word``, with its count ``n``.
    """
    frequent = frequent_grams(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [lookup_grams(word, frequent) for word in batch.column(0).to_pylist()]
            rows = pa.array([row for row, found in enumerate(grams) for _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(column.take(rows) for column in batch.columns),
                 pa.array([place for found in grams for place, _ in found], pa.int32()),
                 pa.array([gram for found in grams for _, gram in found], pa.string()),
                 pa.array(map(letter_parity, batch.column(0).to_pylist()), pa.int64()).take(rows)],
                ["word", "n", "size", "place", "gram", "letters"])

    index = write_table(words.select("word", "n", F.length("word").alias("size")).mapInArrow(
        run, "word string, n bigint, size int, place int, gram string, letters bigint"), work_path(
        words.sparkSession, "gram-index"))
    other = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.col("size").alias("near_size"), F.col("place").alias("near_place"),
                         F.col("letters").alias("near_letters"), "gram")
    # A gram before the edit keeps its distance from the start of the word, one after it that from
    # the end. Comparing numbers first leaves few words to compare.
    longer, moved = (F.col(c) - F.col(f"near_{c}") for c in ("size", "place"))
    found = index.join(other, "gram").where(
        longer.isin(0, 1) & ((moved == 0) | (moved == longer))
        & (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
        & ((longer == 1) | (F.col("word") < F.col("near")))
        & (F.levenshtein("word", "near", 1) == 1))
    pairs = found.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.col("word").alias("near"), F.col("n").alias("near_n")))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Each round doubles the way that every word has gone. Forms are always more frequent than their
    words, so no way ends where it began.
    """
    spark = forms.sparkSession
    ways = write_table(forms.select("word", F.col("form").alias("root")),
                       work_path(spark, "forms"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        step = write_table(ways.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"),
            F.col("_further").isNotNull().alias("moved")), work_path(spark, "forms"))
        ways = step.select("word", "root")
        if step.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5,
                      least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with their near words and the common form that they stand for.

    One row per distinct word of at least ``least_length`` characters and ``least_count``
    occurrences: ``word``, its count ``n``, ``n_near`` words one edit away, and ``form``, the most
    frequent of them (ties: the first in code-point order) with its count ``form_n``. A form has at
    least ``ratio`` times the word's count; without such a one, ``form`` is null. ``root`` is the
    last word reached by following forms, or the word itself. ``ratio`` must exceed 1, and words must
    be longer than the longest gram.

    Null and empty texts have no words, repeated rows count as often as they occur, and an empty
    table gives no rows. ``docs`` may have any other columns.
    """
    if ratio <= 1 or least_length <= LONGEST:
        raise ValueError(f"ratio must exceed 1 and least_length {LONGEST}")
    words = write_table(word_counts(docs, text).where(
        (F.length("word") >= least_length) & (F.col("n") >= least_count)),
        work_path(docs.sparkSession, "words"))

    def best(column: str) -> Column:
        return F.col("_best")[column]

    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("_best"))
    known = write_table(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-best("order") >= ratio * F.col("n"), best("form")).alias("form"),
        F.when(-best("order") >= ratio * F.col("n"), -best("order")).alias("form_n")),
        work_path(docs.sparkSession, "near-words"))
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
