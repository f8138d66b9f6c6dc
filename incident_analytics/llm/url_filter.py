"""URL lists as cascades of Bloom filters that are exact for the whole corpus.

A list holds keys such as ``example.com/en/``: a host with a path that ends in a slash. A key
fits its host and all subdomains, and every path that starts with its path. All keys that the
corpus's URLs could match form the key universe. The first filter of a cascade encodes the
listed keys, the second one the other keys of the universe that the first lets through, the
third the listed keys that the second lets through, and so on until no key is judged wrongly.
URLs are then looked up in the filters alone, without joining the lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.session import checkpoint_dir, work_path
from incident_analytics.sources import write_table

BITS_PER_KEY = 12
HASHES = 6
#: Listed keys of one cascade at most on average; a longer list is looked up in several turns.
CASCADE_KEYS = 4_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path between the host and ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Keys that fit a URL, with at most ``labels`` host labels and ``depth`` slashes."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    first = F.greatest(F.lit(1), F.size(names) - (labels - 1))
    hosts = F.transform(F.sequence(first, F.size(names)), lambda i: F.array_join(
        F.slice(names, i, F.size(names)), "."))
    last = F.least(F.lit(depth), F.size(parts) - 1)
    paths = F.when(last < 1, F.array().cast("array<string>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), last)),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


@dataclass
class Cascade:
    """Bloom filters that alternately encode listed and other keys."""

    levels: list[tuple[int, np.ndarray]]  # number of bits, 64-bit words

    def depth(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How many levels let each key through, one after the other."""
        passed = np.zeros(len(first), dtype=np.int64)
        left = np.arange(len(first))
        for level, (bits, words) in enumerate(self.levels):
            for i in range(HASHES):
                factor = 1 + i + HASHES * level
                bit = (first[left] + factor * second[left]) % bits
                left = left[(words[bit >> 6] >> (bit & 63)) & 1 == 1]
            passed[left] += 1
        return passed

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Membership of keys of the universe, given their two hashes."""
        return self.depth(first, second) % 2 == 1


def _hashes(key: Column) -> tuple[Column, Column]:
    """Two hashes below 2**50 of a key."""
    low = F.lit((1 << 50) - 1)
    return (F.xxhash64(key).bitwiseAND(low), F.xxhash64(F.lit(1), key).bitwiseAND(low))


def build_cascade(universe: DataFrame) -> Cascade:
    """Build the cascade for ``first``, ``second`` (hashes) and ``listed`` of every key."""
    levels: list[tuple[int, np.ndarray]] = []
    encoded = universe.where("listed")
    while True:
        count = encoded.count()
        if not count:
            return Cascade(levels)
        # Each level has another odd size, so keys that collide in one rarely do in the next.
        size = 2 * (count * BITS_PER_KEY // 2) + 65 + 2 * len(levels)
        step = HASHES * len(levels)
        bits = F.explode(F.array(*[
            F.pmod(F.col("first") + F.lit(i + 1 + step) * F.col("second"), F.lit(size))
            for i in range(HASHES)])).alias("bit")
        rows = (encoded.select(bits)
                .groupBy(F.shiftright("bit", 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
                .collect())
        level = np.zeros(size // 64 + 1, dtype=np.int64)
        for row in rows:
            level[row["word"]] = row["bits"]
        levels.append((size, level))
        passing = _passing(universe, Cascade(list(levels)))
        encoded = passing.where("listed" if len(levels) % 2 == 0 else "not listed")
        encoded = write_table(encoded, work_path(universe.sparkSession, "passing"))


def _passing(universe: DataFrame, cascade: Cascade) -> DataFrame:
    """The keys that every level so far lets through."""
    shared = universe.sparkSession.sparkContext.broadcast(cascade)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(i).to_numpy() for i in (0, 1))
            through = shared.value.depth(first, second) == len(cascade.levels)
            yield batch.filter(pa.array(through))

    return universe.mapInArrow(run, universe.schema)


def match_lists(pages: DataFrame, lists: Mapping[str, DataFrame], url: str = "url",
                keep: list[str] | None = None) -> DataFrame:
    """Look up every URL in each list of keys.

    ``lists`` maps a name to a table whose first column holds keys; null keys are ignored.
    Returns ``record`` (the ``keep`` columns), ``host``, ``path`` and ``matches``, a map from
    the list's name to the longest of its keys that fits. Null URLs and those without ``://``
    match nothing. Repeated rows are judged one by one.
    """
    spark = pages.sparkSession
    names = list(pages.columns if keep is None else keep)
    keys = None
    for name, table in lists.items():
        rows = table.select(table[f"`{table.columns[0]}`"].alias("key"), F.lit(name).alias("list"))
        keys = rows if keys is None else keys.unionByName(rows)
    keys = write_table(keys.where("key is not null").distinct(), work_path(spark, "keys"))
    labels, depth = keys.agg(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))),
        F.max(F.size(F.split("key", "/")) - 1)).first()
    frame = pages.select(F.struct(*[pages[f"`{n}`"] for n in names]).alias("record"),
                         url_host(pages[f"`{url}`"]).alias("host"),
                         url_path(pages[f"`{url}`"]).alias("path"),
                         F.create_map().cast("map<string,string>").alias("matches"))
    if labels is None:
        return frame
    fitting = candidate_keys(F.col("host"), F.col("path"), labels, depth)
    universe = write_table(frame.select("host", "path").distinct()
                           .select(F.explode(fitting).alias("key")).distinct(),
                           work_path(spark, "universe"))
    turns = []
    for name in lists:
        own = keys.where(F.col("list") == name).select("key", F.lit(True).alias("listed"))
        first, second = _hashes(F.col("key"))
        known = write_table(
            universe.join(own, "key", "left")
            .select(first.alias("first"), second.alias("second"),
                    F.coalesce("listed", F.lit(False)).alias("listed")), work_path(spark, "list"))
        parts = max(1, -(-known.where("listed").count() // CASCADE_KEYS))
        turns += [(name, part, parts, known.where(F.col("first") % parts == part))
                  for part in range(parts)]
    for at, (name, part, parts, known) in enumerate(turns):
        if at and parts > 1:
            checkpoint_dir(spark)
            frame = frame.checkpoint()
        frame = _look_up(frame, name, build_cascade(known), part, parts, fitting)
    return frame


def _look_up(frame: DataFrame, name: str, cascade: Cascade, part: int, parts: int,
             fitting: Column) -> DataFrame:
    """Add the longest listed key of each URL to ``matches``."""
    shared = frame.sparkSession.sparkContext.broadcast(cascade)
    keyed = frame.withColumn("keys", fitting)
    keyed = (keyed.withColumn("first", F.transform("keys", lambda key: _hashes(key)[0]))
             .withColumn("second", F.transform("keys", lambda key: _hashes(key)[1])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            sizes = keys.value_lengths().to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            one, two = (batch.column(c).flatten().to_numpy() for c in ("first", "second"))
            found = np.flatnonzero((one % parts == part) & shared.value.contains(one, two))
            values = keys.flatten()
            best: list[str | None] = [None] * len(sizes)
            for row, key in zip(rows[found].tolist(), values.take(pa.array(found)).to_pylist()):
                if best[row] is None or len(key) > len(best[row]):
                    best[row] = key
            kept = [batch.column(c) for c in frame_columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(best, pa.string())],
                                             [*frame_columns, "found"])

    frame_columns = frame.columns
    looked = keyed.mapInArrow(run, frame.schema.add("found", "string"))
    before = F.col("matches")[name]
    longer = F.col("found").isNotNull() & (
        before.isNull() | (F.length("found") > F.length(before)))
    return looked.select("record", "host", "path", F.when(longer, F.map_concat(
        F.map_filter("matches", lambda k, _: k != name),
        F.create_map(F.lit(name), F.col("found")))).otherwise(F.col("matches")).alias("matches"))
