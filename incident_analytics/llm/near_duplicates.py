"""Near-duplicate groups by a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches the threshold. Linked
sets share a shingle among their first ``n - ceil(t * n) + 1`` ones in any common order. The
order puts shingles that many documents hold last, so shared passages don't make candidates.

Texts with equal sets are one node, and nodes with the same prefix and size are one group. Only
groups are joined on their shingles. Pairs of groups that pass the size and position filters are
expanded to their nodes, and those are compared in full. Instead of all pairs behind a shingle,
each round first compares its groups with a few pivots: nodes that are already in one component
need no further comparison. What stays apart after these rounds is compared in full, so no link
between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.components import connected_components
from incident_analytics.llm.texts import annotate, column_bytes, space_words, struct_array
from incident_analytics.session import small_batches, work_path
from incident_analytics.sources import write_table

SHINGLE_WORDS = 5
THRESHOLD = 75  # per cent
PIVOT_ROUNDS = 2
#: Groups of a shingle that each round compares with all others.
PIVOTS = 16
#: Counters that shingles share for their order, as a power of two, and how many make a row.
COUNTER_BITS = 22
COUNTER_ROW = 1 << 12
#: Bits of the filter that drops shingles and texts without a partner early.
FILTER_BITS = 26

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _shingles(text: bytes) -> np.ndarray:
    """All shingles of a text in its order, as 64-bit hashes."""
    words = space_words(text)
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        whole = (hashes * _FACTORS[:len(words)]).sum(keepdims=True) + np.uint64(len(words))
        return _mixed(whole).view(np.int64)
    total = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i, factor in enumerate(_FACTORS):
        total += hashes[i:i + len(total)] * factor
    return _mixed(total).view(np.int64)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    found = np.sort(_shingles(text))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _name(*parts: bytes) -> int:
    """A 64-bit name of some bytes."""
    return int.from_bytes(hashlib.blake2b(b"".join(parts), digest_size=8).digest(), "little",
                          signed=True)


def _text_name(text: bytes) -> int:
    """A 64-bit name of a text, much quicker to get than its shingles."""
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _shingle_levels(docs: DataFrame, text: str) -> np.ndarray:
    """For each counter, how often its shingles stand in the texts, on a logarithmic scale.

    All shingles of all documents are counted, each in the counter of its lowest bits. Tasks send
    whole rows of counters, so what they shuffle doesn't grow with the number of shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            found = [_counter(_shingles(x)) for x in column_bytes(batch.column(0))]
            total += np.bincount(np.concatenate([np.zeros(0, np.int64), *found]),
                                 minlength=len(total))
        rows = total.reshape(-1, COUNTER_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([rows[i].astype(np.min_scalar_type(rows[i].max())).tobytes()
                                       for i in used], pa.binary())], ["part", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                values = np.frombuffer(counts, f"u{len(counts) // COUNTER_ROW}")
                sums[part] = sums.get(part, 0) + values.astype(np.int64)
        levels = [(np.log2(1 + x) * 512).astype(np.uint16).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array(levels, pa.binary())], ["part", "levels"])

    found = (docs.select(docs[f"`{text}`"].alias("text"))
             .mapInArrow(count, "part bigint, counts binary").repartition("part")
             .mapInArrow(merge, "part bigint, levels binary").toArrow())
    levels = np.zeros(1 << COUNTER_BITS, np.uint16)
    for part, row in zip(*(c.to_pylist() for c in found.columns)):
        levels[part * COUNTER_ROW:(part + 1) * COUNTER_ROW] = np.frombuffer(row, np.uint16)
    return levels


def _counter(shingles: np.ndarray) -> np.ndarray:
    return shingles & ((1 << COUNTER_BITS) - 1)


def _prefix(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The first shingles in the common order, by level and then by hash: as many as linked sets
    need to share one."""
    n = len(shingles)
    length = n - -(-THRESHOLD * n // 100) + 1 if n else 0
    return shingles[np.argsort(levels[_counter(shingles)], kind="stable")[:length]]


def _filter_words(keys: DataFrame, key: str) -> np.ndarray:
    """A bit filter of fixed size over 64-bit keys."""
    bit = F.col(key).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return words


def _in_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & ((1 << FILTER_BITS) - 1)
    return (words[bit >> 6] >> (bit & 63)) & 1 == 1


def _groups(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes (``node``, ``group``, ``size``, ``origin``, ``row``), ``origin`` naming a text that
    has the node's set, and the prefixes of all groups (``group``, ``size``, ``prefix``)."""
    spark = named.sparkSession
    nodes = write_table(
        named.where("size > 0").groupBy("node").agg(
            F.min(F.struct("row", "group", "size", "origin")).alias("first"))
        .select("node", "first.*"), work_path(spark, "nodes"))
    rows = write_table(nodes.groupBy("group").agg(F.min("row").alias("row")).select("row"),
                       work_path(spark, "groups"))
    return nodes, named.select("row", "group", "size", "prefix").join(rows, "row", "left_semi")


def _shared_prefixes(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (``shingle``, ``group``, ``size``, ``place``) of shingles that can link two nodes.

    Shingles of one group alone are dropped by a bit filter; a few may slip through it. A group
    of several nodes has a row of its own, with the group in the shingle's place.
    """
    spark = nodes.sparkSession
    shared = (groups.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count()
              .where("count > 1").select("shingle"))
    words = spark.sparkContext.broadcast(_filter_words(shared, "shingle"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            sizes = lists.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            shingles = lists.flatten().to_numpy()
            found = np.flatnonzero(_in_filter(words.value, shingles))
            rows = pa.array(owner[found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[found]), batch.column("group").take(rows),
                 batch.column("size").take(rows), pa.array(place[found].astype(np.int64))],
                ["shingle", "group", "size", "place"])

    schema = "shingle bigint, group bigint, size bigint, place bigint"
    inner = nodes.groupBy("group").agg(F.count("*").alias("n"), F.min("size").alias("size")).where(
        "n > 1").select(F.col("group").alias("shingle"), "group", "size",
                        F.lit(0).cast("bigint").alias("place"))
    found = write_table(groups.select("group", "size", "prefix").mapInArrow(keep, schema)
                        .unionByName(inner), work_path(spark, "prefixes"))
    words.destroy()
    return found


def _node_sets(docs: DataFrame, text: str, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole shingle sets of the nodes in ``pairs``, as ``node`` and ``shingles``."""
    spark = docs.sparkSession
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    words = spark.sparkContext.broadcast(_filter_words(wanted, "origin"))
    frame = docs.select(docs[f"`{text}`"].alias("text"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {_text_name(value): value for value in column_bytes(batch.column(0))}
            near = _in_filter(words.value, np.fromiter(texts, np.int64, len(texts)))
            found = [shingle_set(value).tobytes() for value, hit in zip(texts.values(), near) if hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(x) for x in found], pa.int64()), pa.array(found, pa.binary())],
                ["node", "shingles"])

    sets = write_table(frame.mapInArrow(collect, "node bigint, shingles binary")
                       .dropDuplicates(["node"]), work_path(spark, "sets"))
    words.destroy()
    return sets


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one, two = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= THRESHOLD * (len(both) - common))
            kept = batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1)], ["a", "b"])

    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
              .select("a", "b", "x", "y"))
    return write_table(joined.mapInArrow(compare, "a bigint, b bigint"),
                       work_path(pairs.sparkSession, "links"))


def _can_link(one: str, two: str):
    """Size and position filters for two prefix rows whose shingle is their first common one."""
    return F.expr(f"""
        100 * least({one}.size, {two}.size) >= {THRESHOLD} * greatest({one}.size, {two}.size)
        and {100 + THRESHOLD} * least({one}.size - {one}.place, {two}.size - {two}.place)
            >= {THRESHOLD} * ({one}.size + {two}.size)""")


def _unresolved(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Prefix rows of shingles that several components hold, with the smallest and largest
    component among their group's nodes, ``low`` and ``high``."""
    spans = write_table(nodes.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high")),
        work_path(prefixes.sparkSession, "spans"))
    rows = prefixes.join(spans, "group")
    apart = (rows.groupBy("shingle").agg(F.min("low").alias("p"), F.max("high").alias("q"))
             .where("p != q").select("shingle"))
    return write_table(rows.join(apart, "shingle"), work_path(prefixes.sparkSession, "apart"))


def _group_pairs(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Pairs of groups (``a``, ``b``) that can hold linked nodes of different components."""
    inside = (F.col("x.group") == F.col("y.group")) & (F.col("shingle") == F.col("x.group"))
    return (rows.alias("x").join(other.alias("y"), "shingle")
            .where(F.least("x.low", "y.low") != F.greatest("x.high", "y.high"))
            .where(inside | ((F.col("x.group") != F.col("y.group")) & _can_link("x", "y")))
            .select(F.least("x.group", "y.group").alias("a"),
                    F.greatest("x.group", "y.group").alias("b")).distinct())


def _node_pairs(groups: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) of different components behind pairs of groups."""
    one, two = (side.select(F.col("group").alias(key), F.col("node").alias(f"node_{key}"),
                            F.col("component").alias(f"component_{key}"))
                for side, key in ((left, "a"), (right, "b")))
    return (groups.join(one, "a").join(two, "b").where("component_a != component_b")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))


def _linked_nodes(prefixes: DataFrame, nodes: DataFrame, docs: DataFrame,
                  text: str) -> DataFrame | None:
    """The ``component`` of every ``node`` that has links; None if there are no links.

    A round that finds links joins them to the components so far. After one without links, the
    next round goes on with the same rows.
    """
    spark, linked, tried, rows = prefixes.sparkSession, None, None, None
    placed = nodes.withColumn("component", F.col("node"))
    for turn in range(PIVOT_ROUNDS + 1):
        if rows is None:
            rows = _unresolved(prefixes, placed)
            if rows.isEmpty():
                break
        if turn < PIVOT_ROUNDS:
            chance = F.xxhash64("group", F.lit(turn))
            other = rows.groupBy("shingle", F.pmod(chance, F.lit(PIVOTS)).alias("slot")).agg(
                F.min_by(F.struct("group", "size", "place", "low", "high"), chance).alias("p")
            ).select("shingle", "p.*")
            groups = write_table(_group_pairs(rows, other), work_path(spark, "group-pairs"))
            first = placed.groupBy("group").agg(F.min_by(
                F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("p")
            ).select("group", "p.*")
            pairs = _node_pairs(groups, placed, first).unionByName(
                _node_pairs(groups, first, placed))
        else:
            pairs = _node_pairs(_group_pairs(rows, rows), placed, placed)
        pairs = pairs.distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = write_table(pairs, work_path(spark, "pairs"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        if pairs.isEmpty():
            continue
        links = _linked(pairs, _node_sets(docs, text, nodes, pairs))
        if links.isEmpty():
            continue
        if linked is not None:
            links = links.unionByName(linked.select(F.col("node").alias("a"),
                                                    F.col("component").alias("b")))
        linked, rows = connected_components(links), None
        placed = (nodes.join(linked, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
    return linked


def _components(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Every document's ``record``, ``row`` number, set ``size`` and ``component``."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(_shingle_levels(docs, text))

    def compute(texts: list[bytes]) -> pa.StructArray:
        sets = [shingle_set(x) for x in texts]
        prefixes = [_prefix(x, levels.value) for x in sets]
        return struct_array(
            size=pa.array([len(x) for x in sets], pa.int64()),
            node=pa.array([_name(x.tobytes()) for x in sets], pa.int64()),
            group=pa.array([_name(p.tobytes(), b"%d" % len(x)) for p, x in zip(prefixes, sets)],
                           pa.int64()),
            origin=pa.array([_text_name(x) for x in texts], pa.int64()),
            prefix=pa.array(prefixes, pa.list_(pa.int64())))

    named = write_table(
        annotate(docs, text, compute, "struct<size:bigint,node:bigint,group:bigint,origin:bigint,"
                 "prefix:array<bigint>>", keep)
        .select("record", "result.*").withColumn("row", F.monotonically_increasing_id()),
        work_path(spark, "shingles"))
    levels.destroy()
    nodes, groups = _groups(named)
    linked = _linked_nodes(_shared_prefixes(nodes, groups), nodes, docs, text)
    rows = named.select("record", "row", "size", "node")
    if linked is None:
        return rows.withColumnRenamed("node", "component")
    return (rows.join(linked, "node", "left")
            .withColumn("component", F.coalesce("component", "node")).drop("node"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """Label every document with its group of near duplicates.

    Returns one row per document: ``record`` (the ``keep`` columns, which must hold ``key``),
    ``n_shingles`` and ``component_id``, the smallest key in reach of its links. Words stand
    between white space, A-Z in lower case. A text with fewer than five words has one
    shingle, its whole sequence. Null and empty texts have none, link with nothing and keep
    their own key. Repeated rows and repeated keys are labelled like other copies.
    """
    with small_batches(docs.sparkSession):
        rows = _components(docs, text, [key] if keep is None else keep)
    rows = rows.withColumn("_key", F.col(f"record.`{key}`"))
    least = rows.where("size > 0").groupBy("component").agg(F.min("_key").alias("least"))
    return rows.join(least, "component", "left").select(
        "record", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("_key")).alias("component_id"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one left of each group of near duplicates: the one with its smallest
    key. Where rows share that key, one of them stays; texts without words all stay, and a null
    key comes after all others."""
    with small_batches(docs.sparkSession):
        rows = _components(docs, text, list(docs.columns))
    value = F.col(f"record.`{key}`")
    first = (rows.where("size > 0").groupBy("component")
             .agg(F.min(F.struct(value.isNull(), value, "row")).alias("first")).select("first.row"))
    kept = rows.where("size = 0").select("row").unionByName(first)
    return rows.join(kept, "row", "left_semi").select("record.*")
