"""Export lines whose description or surroundings hold the separator, read without shifted fields.

A plain split moves every field after a separator in free text by one place, or drops the line for
its field count. Here quoted lines are split at their quotes, and the surplus fields of other lines
go back to the free-text field they came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions.text import trim_suffix
from incident_analytics.operators.parse import header_of
from incident_analytics.operators.rows import where_computed

#: Separator between the fields of a line that is quoted as a whole.
QUOTED_SEPARATOR = '","'


def split_repaired(lines: DataFrame, header: Column | None = None,
                   full_count: int = len(schema.EXPORT_FIELDS)) -> DataFrame:
    """Add ``fields``, ``separator`` and ``surplus`` to the data lines.

    Header copies and lines shorter than the trailer are left out. ``surplus`` is the number of
    fields beyond ``full_count`` that belong to free text: fields after the geolocation (the last
    field, empty or in parentheses) don't count. It is NULL where fields are missing, but for the
    geolocation.
    """
    head = header_of(lines) if header is None else header
    data = lines.where(~F.col("line").eqNullSafe(head)
                       & (F.length("line") >= schema.TRAILER_LENGTH))
    rest = trim_suffix("line")
    quoted = rest.startswith('"') & rest.endswith('"') & (F.length(rest) > 1)
    inner = F.substring(rest, F.lit(2), F.length(rest) - 2)
    split = data.withColumn("fields", F.when(quoted, F.split(inner, QUOTED_SEPARATOR, -1))
                            .otherwise(F.split(rest, schema.FIELD_SEPARATOR, -1)))
    count = F.size("fields")
    last = F.array_max(F.transform("fields", lambda x, i: F.when(
        (x == "") | x.startswith("(") & x.endswith(")"), i + 1)))
    surplus = F.when(count > full_count, F.greatest(last, F.lit(full_count)) - full_count)
    return (split.withColumn("separator", F.when(quoted, QUOTED_SEPARATOR)
                             .otherwise(schema.FIELD_SEPARATOR))
            .withColumn("surplus", F.when(count >= full_count - 1, F.coalesce(surplus, F.lit(0)))))


def repaired_records(split: DataFrame,
                     names: Sequence[tuple[str, int]] = schema.RECORD_POSITIONS,
                     free_text: int = schema.EXPORT_FIELDS.index("description")) -> DataFrame:
    """Records from ``split_repaired``: ``file_name``, ``line_no`` and the named fields.

    The surplus is joined to the field at position ``free_text`` with the line's separator.
    """
    def field(position: int) -> Column:
        if position == free_text:
            parts = F.slice("fields", F.lit(free_text + 1), F.col("surplus") + 1)
            return F.call_function("array_join", parts, F.col("separator"))
        return F.get("fields", F.lit(position) + (F.col("surplus") if position > free_text else 0))

    return where_computed(split, F.col("surplus").isNotNull(), [
        F.col("file_name"), F.col("line_no"), *[field(at).alias(name) for name, at in names]])
