"""Line-level text functions for export parsing, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics import schema

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_META = ".$|()[{^?*+\\"


def _quote(sep: str) -> str:
    """Java regular expression matching ``sep`` literally.

    A single character is written plainly (escaped when it is a regex metacharacter), which
    lets the JVM split it without running the regex engine.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def trim_suffix(c: ColumnOrName, length: int = schema.TRAILER_LENGTH) -> Column:
    """The text without its last ``length`` characters, whatever they are.

    A text shorter than ``length`` gives the empty string; callers drop such lines first.
    """
    x = _col(c)
    return x.substr(F.lit(1), F.greatest(F.length(x) - F.lit(length), F.lit(0)))


def split_fields(c: ColumnOrName, sep: str = schema.FIELD_SEPARATOR) -> Column:
    """Split on every ``sep`` with no quoting and discard trailing empty fields.

    Leading and inner empty fields are kept. An empty text gives one empty field; a text made
    only of separators gives no field at all.
    """
    x = _col(c)
    q = _quote(sep)
    if len(sep) == 1:
        stripped = F.rtrim(x, F.lit(sep))
    else:
        stripped = F.regexp_replace(x, "(?:" + q + ")+\\z", "")
    return (F.when(x == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def drop_field(c: ColumnOrName, index: int) -> Column:
    """The array without its element at 0-based ``index``; arrays too short keep all."""
    arr = _col(c)
    return F.filter(arr, lambda _, i: i != F.lit(index))


def field_at(c: ColumnOrName, index: int) -> Column:
    """Element at 0-based ``index`` of an array, NULL when the array is shorter."""
    return F.get(_col(c), index)
