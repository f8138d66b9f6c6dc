"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels``, ``benchmark``.

Each job takes the session and the folder, runs one operator over the whole table and returns
one row per document, page or piece. The tokenizer files' folder comes from the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm import (decontamination, extraction, licenses, near_duplicates,
                                    packing, quality_model, quality_rules, token_files, top_k,
                                    toxicity, url_filter)
from incident_analytics.session import work_path
from incident_analytics.sources import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

#: URL rules as (key, verdict); the longest one that fits decides.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))
#: Words that mark a host to block where no rule fits. Only a whole word of the name counts, as
#: between dots or hyphens.
SPAM_WORDS = ("spam", "casino", "bets", "jackpot", "payday", "pills", "viagra", "porn", "adult",
              "ads")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def key_part(key: str, parts: int) -> Column:
    """A stable part number from 0 of each row, from the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    found = extraction.extract_text(pages, keep=["page_id", "url"])
    return found.select("record.*", "text", F.length("text").cast("bigint").alias("n_chars"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    ledger = quality_rules.rule_ledger(docs, keep=["doc_id"])
    return ledger.select("record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~quality_rules.passes("base")).alias("base_failed"),
                         quality_rules.passes("strict").alias("kept"), "failures")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token files and list every document as read back from them."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    path = work_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from the fit."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    found = quality_model.score_quality(docs, labels.where(key_part("doc_id", 3) != 1),
                                        keep=["doc_id"]).select("record.doc_id", "score")
    return found.select("doc_id", F.coalesce(key_part("doc_id", 3) == 1, F.lit(False)).alias(
        "held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_index(spark: SparkSession, folder: str) -> toxicity.ExampleIndex:
    """The labelled examples of a folder; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    return toxicity.fit_examples(docs, labels.where(key_part("doc_id", 4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the examples that voted."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = toxicity.score_toxicity(docs, toxicity_index(spark, folder), keep=["doc_id"])
    return found.select("record.doc_id", "result.*").select(
        "doc_id", F.coalesce(key_part("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest rule, else by the words of its host's name.

    Where no rule fits, a host on the list is blocked with or without a path in the URL.
    """
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    host = url_filter.url_host(F.col("url"))
    spam = pages.where(host.rlike(rf"(\A|[.-])({'|'.join(SPAM_WORDS)})([.-]|\z)")).select(
        F.concat(host, F.lit("/")).alias("key")).distinct()
    lists = {verdict: spark.createDataFrame([(k,) for k, v in URL_RULES if v == verdict],
                                            "key string") for verdict in ("allow", "block")}
    ruled = url_filter.match_lists(pages, lists, keep=["page_id", "url"]).select(
        "record.*", F.col("host").alias("url_host"), F.col("path").alias("url_path"),
        F.col("matches").alias("rules"))
    bare = (F.col("url_host") != "") & (F.col("url_path") == "")
    ruled = ruled.withColumn("url", F.when(bare, F.concat(
        F.lit("http://"), "url_host", F.lit("/"))).otherwise(F.col("url")))
    found = url_filter.match_lists(ruled, {"spam": spam}, keep=[
        "page_id", "url_host", "url_path", "rules"])
    allow, block = (F.col("record.rules")[v] for v in ("allow", "block"))
    rule = F.when(F.length(allow) > F.coalesce(F.length(block), F.lit(0)), allow).otherwise(block)
    blocked = F.when(rule.isNull(), F.col("matches")["spam"].isNotNull()).otherwise(
        F.coalesce(rule == block, F.lit(False)))
    return found.select("record.page_id", F.col("record.url_host").alias("host"),
                        F.col("record.url_path").alias("path"), rule.alias("rule"),
                        F.when(blocked, "block").otherwise("allow").alias("verdict"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return near_duplicates.near_duplicate_groups(docs).select(
        "record.doc_id", "n_shingles", "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    packed = packing.pack_documents(docs, tokenizer_path(), keep=["doc_id"])
    return packed.select("record.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         "offset")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in passages of benchmark items, and in which."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, folder, "benchmark", ["item_id", "text"])
    found = decontamination.benchmark_spans(docs, benchmark, keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("record.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast(
        "bigint").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias(
        "items_sha256"), "spans").withColumn("contaminated", F.col("n_hit") > 0)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = licenses.scan_licenses(docs, keep=["doc_id"]).select("record.doc_id", "result.*")
    base, starts = F.col("phrases.label"), F.col("phrases.start")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("spans.label"))), ",").alias("labels"),
        "score", "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    found = top_k.top_scores(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


#: The same matches in plain SQL over a table named embeddings.
NEAREST_VECTORS_SQL = """
WITH usable AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * x::DOUBLE) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)
                      AS INTEGER) AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""
