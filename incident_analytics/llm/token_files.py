"""Token files: whole texts as ids in document order, range-coded in checksummed blocks.

A token file is a Parquet table. Each row holds a run of whole documents: their keys and token
counts, and their ids as range-coded blocks. Rows of one range partition share a ``shard``
number, and shards follow the document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.llm.range_coder import CodedGroup, decode, encode
from incident_analytics.llm.tokens import TokenEncoder
from incident_analytics.session import shuffle_partitions

#: Ids of one row at least, unless the shard ends; a document is never split over rows.
ROW_IDS = 1 << 21
BLOCK_IDS = 1024

CODED = ("count bigint, block int, ranked binary, sizes binary, checksums binary, "
         "payload binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending ``key`` order.

    ``path`` must not exist. Null texts count as empty. Rows with equal keys stay separate
    documents, ordered by a hash of their text; null keys come first.
    """
    ordered = (docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].alias("text"))
               .repartitionByRange(shuffle_partitions(docs.sparkSession), "key", F.xxhash64("text"))
               .sortWithinPartitions("key", F.xxhash64("text")))
    kind = ordered.schema["key"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.load(tokenizer)
        before, keys, held = 0, [], []

        def row(key_type: pa.DataType) -> pa.RecordBatch:
            group = encode(np.concatenate(held), BLOCK_IDS)
            columns = {"keys": ([keys], pa.list_(key_type)),
                       "lengths": ([[len(x) for x in held]], pa.list_(pa.int64())),
                       "before": ([before], pa.int64()), "count": ([group.count], pa.int64()),
                       "block": ([group.block], pa.int32())}
            columns |= {name: ([getattr(group, name)], pa.binary())
                        for name in ("ranked", "sizes", "checksums", "payload")}
            return pa.RecordBatch.from_arrays([pa.array(*c) for c in columns.values()],
                                              list(columns))

        count, key_type = 0, pa.null()
        for batch in batches:
            key_type = batch.column(0).type
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                keys.append(name)
                held.append(np.append(ids, np.uint32(end_id)).astype("<u4"))
                count += len(held[-1])
                if count >= ROW_IDS:
                    yield row(key_type)
                    before, count, keys, held = before + count, 0, [], []
        if held:
            yield row(key_type)

    coded = ordered.mapInArrow(
        rows, f"keys array<{kind}>, lengths array<bigint>, before bigint, {CODED}")
    (coded.withColumn("shard", F.spark_partition_id())
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian 32-bit integers). Damaged blocks raise an error."""
    table = spark.read.parquet(path)
    totals = table.groupBy("shard").agg(F.sum("count").alias("ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    kind = table.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                get = {name: row.column(name)[0] for name in row.schema.names}
                group = CodedGroup(*(get[name].as_py() for name in (
                    "count", "block", "ranked", "sizes", "checksums", "payload")))
                data = decode(group).tobytes()
                lengths = np.array(get["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [get["keys"].values, pa.array(get["before"].as_py() + ends - lengths),
                     pa.array(lengths),
                     pa.array([data[4 * (b - n):4 * b] for b, n in
                               zip(ends.tolist(), lengths.tolist())], pa.binary()),
                     pa.array(np.full(len(ends), get["shard"].as_py(), np.int32))],
                    ["key", "start", "n_tokens", "ids", "shard"])

    found = table.mapInArrow(
        documents, f"key {kind}, start bigint, n_tokens bigint, ids binary, shard int")
    return (found.join(F.broadcast(totals), "shard")
            .select("key", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"))
