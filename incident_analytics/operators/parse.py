"""Export line parsing: header removal, field splitting, arity checks and record naming.

Lines are a DataFrame ``(file_name, line_no, line)``. Every step is a column expression or a
filter over it, so parsing is one narrow, fully code-generated pass with no shuffle. The header
is found by a scalar subquery (one small aggregate whose single value every task then compares
against), not by sending lines to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions.text import drop_field, field_at, split_fields, trim_suffix
from incident_analytics.operators.rows import where_computed

HEADER, SHORT, KEPT, DROPPED = "header", "short", "kept", "dropped"
LINE_KEY = ("file_name", "line_no")


def header_aggregate() -> Column:
    """Aggregate giving the text of line 1 of the first file by name; NULL when the first
    file has no line 1, in which case no line counts as a header."""
    first = F.struct(F.col("file_name"), F.col("line_no"))
    return F.min_by(F.when(F.col("line_no") == 1, F.col("line")), first)


def header_of(lines: DataFrame) -> Column:
    """The header of ``lines`` as a scalar subquery, whose single value every task then
    compares against.

    The first file name reads only the ``file_name`` column, and the header lookup filters on
    ``line_no = 1``, which the Parquet scan uses to skip row groups.
    """
    first_file = lines.agg(F.min("file_name")).scalar()
    return (lines.where((F.col("line_no") == F.lit(1)) & (F.col("file_name") == first_file))
            .agg(F.min("line")).scalar())


def drop_header(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """Lines not exactly equal to the header; every copy of it is removed, variants stay."""
    h = _header_column(lines, header)
    return lines.where(~F.col("line").eqNullSafe(h))


def _header_column(lines: DataFrame, header: Column | str | None) -> Column:
    if header is None:
        return header_of(lines)
    return F.lit(header) if isinstance(header, str) else header


def classify_lines(lines: DataFrame, header: Column | str | None = None,
                   sep: str = schema.FIELD_SEPARATOR,
                   trailer: int = schema.TRAILER_LENGTH,
                   kept_counts: Sequence[int] = schema.KEPT_FIELD_COUNTS,
                   strict: bool = False) -> DataFrame:
    """Add ``fields``, ``field_count`` and ``outcome`` to every line.

    ``outcome`` is ``header`` for a copy of the header, ``short`` for a line under ``trailer``
    characters (``field_count`` 0), ``kept`` when the field count is one of ``kept_counts``
    and ``dropped`` otherwise. ``fields`` are the ``sep``-separated fields of the line without
    its trailer, trailing empty fields discarded. With ``strict``, a short line that is not
    the header fails the query instead, since it has no trailer to cut.
    """
    h = _header_column(lines, header)
    is_header = F.col("line").eqNullSafe(h)
    short = F.length("line") < F.lit(trailer)
    if strict:
        message = F.concat(F.lit("line too short to hold a trailer: "), F.col("file_name"),
                           F.lit(":"), F.col("line_no").cast("string"))
        short = F.when(short & ~is_header, F.raise_error(message)).otherwise(short)
    fields = split_fields(trim_suffix(F.col("line"), trailer), sep)
    with_fields = lines.withColumn("fields", F.when(~short, fields))
    count = F.coalesce(F.size("fields"), F.lit(0)).cast("int")
    outcome = (F.when(is_header, F.lit(HEADER))
               .when(short, F.lit(SHORT))
               .when(F.col("field_count").isin(*kept_counts), F.lit(KEPT))
               .otherwise(F.lit(DROPPED)))
    return (with_fields.withColumn("field_count", count)
            .withColumn("outcome", outcome))


def split_lines(lines: DataFrame, header: Column | str | None = None,
                sep: str = schema.FIELD_SEPARATOR,
                trailer: int = schema.TRAILER_LENGTH) -> DataFrame:
    """``(file_name, line_no, fields, field_count)`` for every line that is neither a header
    copy nor shorter than the trailer."""
    classified = classify_lines(lines, header, sep, trailer)
    return where_computed(classified, ~F.col("outcome").isin(HEADER, SHORT),
                 [F.col(c) for c in ("file_name", "line_no", "fields", "field_count")])


def name_fields(fields: Column, names: Sequence[tuple[str, int]] = schema.RECORD_POSITIONS,
                full_count: int = max(schema.KEPT_FIELD_COUNTS)) -> list[Column]:
    """Record columns taken from a field array: a full-length array first loses its last
    field (the geolocation), then each name takes the field at its position.

    When no name points at the last position the drop cannot change any value, so it is
    left out of the plan.
    """
    if any(pos >= full_count - 1 for _, pos in names):
        fields = F.when(F.size(fields) == F.lit(full_count),
                        drop_field(fields, full_count - 1)).otherwise(fields)
    return [field_at(fields, pos).alias(name) for name, pos in names]


def parse_records(lines: DataFrame, header: Column | str | None = None,
                  sep: str = schema.FIELD_SEPARATOR,
                  trailer: int = schema.TRAILER_LENGTH,
                  kept_counts: Sequence[int] = schema.KEPT_FIELD_COUNTS,
                  names: Sequence[tuple[str, int]] = schema.RECORD_POSITIONS,
                  strict: bool = False) -> DataFrame:
    """Stop records from export lines: ``file_name``, ``line_no`` and the named fields.

    Header copies, short lines and lines of another field count are dropped; repeated lines
    stay. All record fields are non-NULL strings, taken exactly as written. With ``strict``,
    a short line fails the query (see ``classify_lines``).
    """
    classified = classify_lines(lines, header, sep, trailer, kept_counts, strict)
    return where_computed(classified, F.col("outcome") == F.lit(KEPT),
                 [F.col("file_name"), F.col("line_no"),
                  *name_fields(F.col("fields"), names, max(kept_counts))])


def rejected_lines(lines: DataFrame, header: Column | str | None = None,
                   sep: str = schema.FIELD_SEPARATOR,
                   trailer: int = schema.TRAILER_LENGTH,
                   kept_counts: Sequence[int] = schema.KEPT_FIELD_COUNTS) -> DataFrame:
    """Every line that does not become a record, with ``reason`` (``header``, ``short`` or
    ``field_count``) and its ``field_count``; the line text is unchanged."""
    classified = classify_lines(lines, header, sep, trailer, kept_counts)
    reason = F.when(F.col("outcome") == F.lit(DROPPED), F.lit("field_count")).otherwise(
        F.col("outcome"))
    return where_computed(classified, F.col("outcome") != F.lit(KEPT),
                 [F.col("file_name"), F.col("line_no"), F.col("line"), reason.alias("reason"),
                  F.col("field_count")])


def line_quality(lines: DataFrame, header: Column | str | None = None,
                 sep: str = schema.FIELD_SEPARATOR,
                 trailer: int = schema.TRAILER_LENGTH,
                 kept_counts: Sequence[int] = schema.KEPT_FIELD_COUNTS) -> DataFrame:
    """Line counts per file, outcome and field count; partial counts are combined map-side,
    so only one small row per task and group is shuffled."""
    classified = classify_lines(lines, header, sep, trailer, kept_counts)
    return (classified.groupBy("file_name", "outcome", "field_count")
            .agg(F.count(F.lit(1)).alias("lines")))
