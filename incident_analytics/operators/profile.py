"""Data-quality profiles of a table: distinct values, per-column counts, cardinality
estimates, frequent values and a repeatable preview.

Multi-column profiles unpivot the columns into ``(column, value)`` pairs and aggregate once,
so the table is scanned once whatever the number of columns, and every aggregation combines
partial results map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(df: DataFrame, columns: Sequence[str], name: str = "column",
           value: str = "value") -> DataFrame:
    cols = list(columns)
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], cols, name, value)


def distinct_values(df: DataFrame, columns: Sequence[str], name: str = "field") -> DataFrame:
    """``(<name>, value)`` for every column and distinct value; NULL is one value."""
    return _pairs(df, columns, name).distinct()


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``rows``, ``null_rows``, ``blank_rows`` (empty or only spaces) and
    ``distinct_values`` (distinct non-NULL values, compared exactly).

    Values are first counted per column and hash, so no text is shuffled; the per-column figures
    are sums over those counts. Two 64-bit hashes with different seeds stand for a value. Every
    column gets a row, even for an empty table.
    """
    spark = df.sparkSession
    value = F.col("value")
    counted = (_pairs(df, columns)
               .select("column", F.when(value.isNotNull(), F.xxhash64(value)).alias("digest"),
                       F.xxhash64(F.lit(1), value).alias("second"),
                       (F.trim(value) == F.lit("")).alias("blank"))
               .groupBy("column", "digest", "second", "blank")
               .agg(F.count(F.lit(1)).alias("n")))
    # One row per requested column: its size is fixed by the column list, so it is broadcast.
    names = F.broadcast(spark.createDataFrame([(c,) for c in columns], "column string"))
    digest = F.col("digest")
    per_column = counted.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(digest.isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank_rows"),
        F.count(digest).alias("distinct_values"))
    zero = F.lit(0).cast("bigint")
    return names.join(per_column, "column", "left").select(
        "column", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                    for c in ("rows", "null_rows", "blank_rows", "distinct_values")])


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """``(column, distinct_estimate)``: HyperLogLog estimates of the distinct non-NULL values
    of each column, with ``2 ** lg_k`` buckets (relative standard error about
    ``1.04 / 2 ** (lg_k / 2)``, 0.8% by default; small counts are exact).

    Each task keeps one compact sketch per column and only sketches are shuffled, so the cost
    does not grow with the number of distinct values. Values enter the sketch as 64-bit
    hashes, so that empty strings count like any other value.
    """
    def hashed(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c)))

    estimates = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(hashed(c), lg_k)).alias(c)
                         for c in columns])
    return estimates.unpivot([], list(columns), "column", "distinct_estimate") \
        .select("column", F.col("distinct_estimate").cast("bigint"))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01,
                    out: str = "rows_estimate") -> DataFrame:
    """Values of ``column`` (NULL left out) holding at least ``min_share`` of all rows, with
    their row counts.

    Counts are exact: per-value counts are combined map-side, so a value that holds a large
    share of the rows costs one row per task in the shuffle. The row total is a scalar
    subquery that Parquet answers from file footers.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(out)))
    return counts.where(F.col(out) >= F.lit(min_share) * total)


def conflicting_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per column: ``groups`` (distinct ``key`` values) and ``conflicting_groups``, the keys
    whose rows hold more than one distinct value of the column (NULL counts as a value).

    One aggregation by key covers every column: the smallest and largest 64-bit hash of the
    values, and how many rows are NULL. All buffers are fixed-width, so rows of one key are
    combined map-side and each task shuffles at most one row per key, however hot the key.
    Two values are taken as equal when their hashes are equal; for two different values of
    one key to be missed, their 64-bit hashes would have to collide.
    """
    aggs = []
    for i, c in enumerate(columns):
        h = F.xxhash64(F.col(c))
        aggs += [F.min(F.when(F.col(c).isNotNull(), h)).alias(f"_lo{i}"),
                 F.max(F.when(F.col(c).isNotNull(), h)).alias(f"_hi{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"_nulls{i}")]
    per_key = df.groupBy(key).agg(*aggs)
    flags = []
    for i, c in enumerate(columns):
        values = ((F.col(f"_lo{i}") < F.col(f"_hi{i}"))
                  | (F.col(f"_lo{i}").isNotNull() & (F.col(f"_nulls{i}") > 0)))
        flags.append(F.count_if(values).alias(c))
    totals = per_key.agg(F.count(F.lit(1)).alias("_groups"), *flags)
    return totals.unpivot(["_groups"], list(columns), "column", "conflicting_groups") \
        .select("column", F.col("_groups").alias("groups"), "conflicting_groups")


def repeat_histogram(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(copies, keys, rows)``: how many keys occur exactly ``copies`` times, and their rows.

    Meant for a key whose equal rows are exact copies, so ``copies - 1`` rows of each key are
    repeats. Counts per key are combined map-side before the shuffle.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    return per_key.groupBy("copies").agg(F.count(F.lit(1)).alias("keys"),
                                         F.sum("copies").alias("rows"))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order; each task keeps only its own top ``n``."""
    return df.orderBy(*order_by).limit(n)
