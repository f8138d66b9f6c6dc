"""Helpers shared by the text operators: words, bounded Arrow batches, row annotation.

Python code here runs inside Spark tasks, one Arrow batch at a time, so memory depends on the
batch size and not on the table.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Rows whose texts and results a task holds at once.
HELD = 2048

_KEPT = (string.ascii_lowercase + string.digits).encode()
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_PLAIN_WORDS = bytes(
    b if b in _KEPT or b >= 0x80 else (b + 32 if chr(b) in string.ascii_uppercase else 32)
    for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(_PLAIN_WORDS).split()


def space_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def column_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def annotate(docs: DataFrame, text: str, compute: Callable[[list[bytes]], pa.StructArray],
             result: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Run ``compute`` over the texts and return columns ``record`` and ``result``.

    ``record`` is a struct of the ``keep`` columns (all by default), so no column name of
    ``docs`` can clash with a result. ``result`` is the DDL of the struct that ``compute``
    returns for some of the texts. Null texts arrive as empty ones; one row comes out per row.
    """
    names = list(docs.columns if keep is None else keep)
    record = F.struct(*[docs[f"`{name}`"] for name in names]).alias("record")
    inside = text in names
    frame = docs.select(record) if inside else docs.select(record, docs[f"`{text}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HELD):
                part = batch.slice(at, HELD)
                rows = part.column(0)
                column = rows.field(names.index(text)) if inside else part.column(1)
                yield pa.RecordBatch.from_arrays([rows, compute(column_bytes(column))],
                                                 ["record", "result"])

    schema = frame.select("record").schema.add("result", DataType.fromDDL(result))
    return frame.mapInArrow(run, schema)


def struct_array(**columns: pa.Array) -> pa.StructArray:
    """A struct column from named columns."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
