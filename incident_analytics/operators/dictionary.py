"""Frequency dictionaries of free-text columns, and the operators built on them.

A dictionary is a table ``(column, value, rows, index)``: per source column, each distinct
value with its row count and its 0-based rank by descending count, ties broken by ascending
value (code-point order). Dictionaries stay tables from start to end: values are counted in one
aggregation combined map-side, ranked by a distributed prefix sum, and joined back to rows.
Nothing collects a dictionary on the driver, so a column of street addresses with millions of
values is handled like a column of five colours. Joins back to the rows are left to adaptive
execution, which broadcasts a dictionary only once its measured size is under the broadcast
threshold and otherwise shuffles both sides, splitting hot values such as a checkpoint
location that holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.operators.ordering import exclusive_prefix_sum


def _as_text(column: str, null_as: str | None) -> F.Column:
    value = F.col(column).cast("string")
    return F.coalesce(value, F.lit(null_as)) if null_as is not None else value


def value_counts(df: DataFrame, columns: Sequence[str] = schema.INDEXED_COLUMNS,
                 null_as: str | None = "") -> DataFrame:
    """``(column, value, rows)`` for every column and distinct value; NULL is counted as
    ``null_as`` (or kept as NULL when ``null_as`` is None)."""
    cols = list(columns)
    pairs = df.select(*[_as_text(c, null_as).alias(c) for c in cols]) \
        .unpivot([], cols, "column", "value")
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def frequency_dictionaries(df: DataFrame, columns: Sequence[str] = schema.INDEXED_COLUMNS,
                           null_as: str = "", with_size: bool = False) -> DataFrame:
    """``(column, value, rows, index)``: each value's rank by descending row count, ties by
    ascending value; NULL counts as ``null_as``. With ``with_size``, also ``size``, the
    number of values in the column's dictionary."""
    counts = value_counts(df, columns, null_as)
    ranked = exclusive_prefix_sum(counts, [F.col("rows").desc(), F.col("value").asc()],
                                  group_by=["column"], out="index",
                                  total_out="size" if with_size else None)
    out = ["column", "value", "rows", F.col("index").cast("double").alias("index")]
    if with_size:
        out.append("size")
    return ranked.select(*out)


def fit_dictionaries(df: DataFrame, path: str,
                     columns: Sequence[str] = schema.INDEXED_COLUMNS, null_as: str = "",
                     with_size: bool = False) -> DataFrame:
    """Build the frequency dictionaries and write them at ``path`` as a Parquet table
    partitioned by column; return the written table.

    Jobs that join the dictionaries back several times then read only the partition of the
    column they need, and the join strategy is chosen from that partition's real size.
    """
    built = frequency_dictionaries(df, columns, null_as, with_size)
    built.write.partitionBy("column").parquet(path)
    return df.sparkSession.read.parquet(path).select(*built.columns)


UNSEEN_MODES = ("null", "skip", "error")


def index_columns(df: DataFrame, dictionaries: DataFrame,
                  columns: Sequence[str] = schema.INDEXED_COLUMNS,
                  keep: Sequence[str] = ("stop_id", "charge"), null_as: str = "",
                  unseen: str = "null") -> DataFrame:
    """``keep`` columns and ``<column>_index`` for each column: the index of the row's value
    (NULL as ``null_as``) in that column's dictionary.

    Dictionaries built on the same table know every value. For dictionaries applied to other
    data, ``unseen`` says what a value missing from its dictionary gets: ``null`` (a NULL
    index), ``skip`` (the row is dropped) or ``error`` (the query fails).
    """
    if unseen not in UNSEEN_MODES:
        raise ValueError(f"unseen must be one of {UNSEEN_MODES}")
    out = df.select(*keep, *[_as_text(c, null_as).alias(c) for c in columns])
    for c in columns:
        entries = dictionaries.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(c), F.col("index").alias(f"{c}_index"))
        out = out.join(entries, c, "inner" if unseen == "skip" else "left")
    indices = [F.col(f"{c}_index") for c in columns]
    if unseen == "error":
        indices = [F.when(F.col(f"{c}_index").isNull(),
                          F.raise_error(F.concat(F.lit(f"value not in the {c} dictionary: "),
                                                 F.col(c))))
                   .otherwise(F.col(f"{c}_index")).alias(f"{c}_index") for c in columns]
    return out.select(*keep, *indices)


def decode_columns(indexed: DataFrame, dictionaries: DataFrame,
                   columns: Sequence[str] = schema.INDEXED_COLUMNS,
                   keep: Sequence[str] = ("stop_id", "charge")) -> DataFrame:
    """``keep`` columns and, for each ``<column>_index``, the dictionary value it stands for,
    under the column's own name."""
    out = indexed
    for c in columns:
        entries = dictionaries.where(F.col("column") == F.lit(c)).select(
            F.col("index").alias(f"{c}_index"), F.col("value").alias(c))
        out = out.join(entries, f"{c}_index", "left")
    return out.select(*keep, *columns)


def one_hot(df: DataFrame, dictionaries: DataFrame, column: str = "dl_state",
            keep: Sequence[str] = ("stop_id", "charge"), null_as: str = "") -> DataFrame:
    """One-hot encoding of ``column`` by its dictionary index, dropping the last category.

    ``dictionaries`` must carry ``size``. Adds the value (NULL as ``null_as``), its index and
    ``<column>_vec``: ``size - 1`` doubles, 1.0 at the index; the last category is all zeros
    and a one-value dictionary gives an empty list. The list is dense, which suits
    dictionaries of modest size such as states.
    """
    entries = dictionaries.where(F.col("column") == F.lit(column)).select(
        F.col("value").alias(column), F.col("index").alias(f"{column}_index"), "size")
    rows = df.select(*keep, _as_text(column, null_as).alias(column))
    joined = rows.join(entries, column, "left")
    idx = F.col(f"{column}_index").cast("int")
    vec = F.when(F.col("size") > 1,
                 F.transform(F.sequence(F.lit(0), (F.col("size") - 2).cast("int")),
                             lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))
                 ).otherwise(F.array().cast("array<double>"))
    return joined.select(*keep, column, f"{column}_index", vec.alias(f"{column}_vec"))


def sorted_codes(df: DataFrame, column: str = "state") -> DataFrame:
    """``(<column>, rows, code)`` per distinct non-NULL value: ``code`` is the value's first
    0-based position in the sorted list of all values with repeats, i.e. the number of
    values sorting strictly before it."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    coded = exclusive_prefix_sum(counts, [F.col(column).asc()], weight=F.col("rows"),
                                 out="code")
    return coded.select(column, "rows", F.col("code").cast("int").alias("code"))


def sorted_lookup(df: DataFrame, probes: DataFrame, column: str = "state",
                  probe: str = "probe", probe_key: str = "probe_id",
                  removed: str | None = " ") -> DataFrame:
    """Position of each probe in the sorted list of all non-NULL ``column`` values (repeats
    kept) after removing one element equal to ``removed``, if there is one.

    ``position`` is the 0-based index of the probe's first occurrence, or -1 when the probe
    is absent or NULL. Removing one element lowers a value's count by one, so the positions
    are a prefix sum over the adjusted counts.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    if removed is not None:
        counts = counts.withColumn(
            "rows", F.col("rows") - F.when(F.col(column) == F.lit(removed), 1).otherwise(0))
    coded = exclusive_prefix_sum(counts, [F.col(column).asc()], weight=F.col("rows"),
                                 out="code")
    present = coded.where(F.col("rows") > 0).select(
        F.col(column).alias(probe), F.col("code").cast("int").alias("position"))
    return (probes.select(probe_key, probe).join(present, probe, "left")
            .select(probe_key, probe,
                    F.coalesce("position", F.lit(-1)).cast("int").alias("position")))
