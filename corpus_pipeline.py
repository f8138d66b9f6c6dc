"""From raw documents to packed training sequences, one filter at a time.

Each stage takes the documents that the stage before it kept. Its result is written as Parquet
and read again, so a stage starts from files and not from the work of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.llm import (decontamination, jobs, near_duplicates, packing,
                                    quality_rules, toxicity)
from incident_analytics.session import work_path
from incident_analytics.sources import read_table, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents whose nearest labelled examples are toxic."""
    return toxicity.clean_documents(docs, jobs.toxicity_index(spark, folder))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that fail a quality rule."""
    return quality_rules.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), keep=["doc_id"]).select(
        "record.*", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), work_path(spark, name.replace(" ", "-")))
    return docs
