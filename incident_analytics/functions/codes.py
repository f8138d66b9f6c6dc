"""Rule encoders: dirty text fields to integer codes, as Spark column expressions.

Every function takes a column (or a column name) and returns a ``Column`` built from built-in
expressions, so the work stays inside whole-stage code generation. Matching is exact: values
are neither trimmed nor case-folded. A NULL input, or any value the rule does not recognise,
gets the fallback code; no encoder returns NULL.

With ``strict=True`` the parsing encoders fail the query through ``raise_error`` on input the
rule cannot read at all (for example an hour that is not a number), instead of falling back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics import schema

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c: ColumnOrName, mapping: Iterable[tuple[str, int]],
              default: int = schema.UNKNOWN_CODE) -> Column:
    """Exact lookup of a text value in a small code table; unmatched and NULL give ``default``."""
    x = _col(c)
    expr = None
    for value, code in mapping:
        expr = (F.when(x == F.lit(value), F.lit(code)) if expr is None
                else expr.when(x == F.lit(value), F.lit(code)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def _leading_int(x: Column, pattern: str) -> Column:
    """Integer read from the start of ``x`` by ``pattern``; NULL when there is no match."""
    return F.nullif(F.regexp_extract(x, pattern, 0), F.lit("")).try_cast("int")


def _hour_texts(low: int, high: int) -> list[str]:
    """The two-character texts that read as an hour from ``low`` to ``high``."""
    return ([f"{hour:02d}" for hour in range(low, high + 1)]
            + [f"+{hour}" for hour in range(low, min(high, 9) + 1)] + ["-0"] * (low == 0))


def day_part(c: ColumnOrName, evening_code: int = schema.EVENING_CODE,
             strict: bool = False) -> Column:
    """Part of day from a ``HH:MM:SS`` time: hours 0-5 give 0, 6-11 give 1, 12-17 give 2,
    18-23 give ``evening_code`` (2 by default), anything else -1.

    The hour is the first two characters read as an integer, so a sign counts (``-1`` is
    hour -1, hence -1). ``7:05:00``, ``' 7:05'``, ``''`` and NULL give -1.
    """
    x = _col(c)
    start = F.substring(x, 1, 2)
    code = (F.when(start.isin(_hour_texts(0, 5)), F.lit(schema.NIGHT_CODE))
            .when(start.isin(_hour_texts(6, 11)), F.lit(schema.MORNING_CODE))
            .when(start.isin(_hour_texts(12, 17)), F.lit(schema.AFTERNOON_CODE))
            .when(start.isin(_hour_texts(18, 23)), F.lit(evening_code))
            .otherwise(F.lit(schema.UNKNOWN_CODE)))
    if strict:
        return F.when(x.isNotNull() & ~x.rlike(r"^[0-9+-][0-9]"),
                      F.raise_error(F.concat(F.lit("unreadable stop time: "), x))
                      ).otherwise(code)
    return code


def vehicle_code(c: ColumnOrName, strict: bool = False) -> Column:
    """Vehicle type code from a ``NN - Label`` text: the first two characters as an integer
    when the first is 0, 1 or 2 and the second a digit (00-29), else -1."""
    x = _col(c)
    code = F.coalesce(_leading_int(x, r"^[0-2][0-9]"), F.lit(schema.UNKNOWN_CODE))
    if strict:
        unreadable = x.rlike(r"^[0-2]") & ~x.rlike(r"^[0-2][0-9]")
        return F.when(unreadable,
                      F.raise_error(F.concat(F.lit("unreadable vehicle type: "), x))
                      ).otherwise(code)
    return code


def model_year(c: ColumnOrName, low: int = schema.MIN_YEAR, high: int = schema.MAX_YEAR,
               fill: int = schema.FILL_YEAR, strict: bool = False) -> Column:
    """Cleaned model year: a 4-digit year within ``[low, high]`` is kept, anything else
    (``' 2008'``, ``'3503'``, ``'19X5'``, ``'2018'``, NULL) becomes ``fill``.

    A 4-character text whose integer value is at least 1000 can only be four digits, so the
    length test plus the range test is the whole rule.
    """
    x = _col(c)
    value = x.try_cast("int")
    code = (F.when((F.length(x) == 4) & value.between(low, high), value)
            .otherwise(F.lit(fill)))
    if strict:
        unreadable = (F.length(x) == 4) & x.rlike(r"^[12]") & ~x.rlike(r"^[0-9]{4}\z")
        return F.when(unreadable,
                      F.raise_error(F.concat(F.lit("unreadable model year: "), x))
                      ).otherwise(code)
    return code


def race_code(c: ColumnOrName) -> Column:
    """Race label code (WHITE 0 ... HISPANIC 6), -1 for anything else."""
    return map_codes(c, schema.RACE_CODES)


def gender_code(c: ColumnOrName) -> Column:
    """Gender code: ``M`` 0, ``F`` 1, anything else -1."""
    return map_codes(c, schema.GENDER_CODES)


def violation_code(c: ColumnOrName) -> Column:
    """Violation type code: ``Citation`` 0, ``Warning`` 1, anything else -1."""
    return map_codes(c, schema.VIOLATION_CODES)


def yes_no(c: ColumnOrName) -> Column:
    """Flag code: ``Yes`` 1, ``No`` 0, anything else (``YES``, ``'No '``, ``''``) -1."""
    return map_codes(c, schema.FLAG_CODES)


def out_of_state(c: ColumnOrName, home: str = schema.HOME_STATE) -> Column:
    """0 for the home registration state, 1 for any other value."""
    return F.when(_col(c) == F.lit(home), F.lit(0)).otherwise(F.lit(1))


def well_formed_state(c: ColumnOrName) -> Column:
    """True for a state text of exactly two characters (spaces count)."""
    return F.length(_col(c)) == 2


def injury_label(c: ColumnOrName) -> Column:
    """Injury label: 1.0 when the flag is exactly ``Yes``, else 0.0 (unknown counts as no)."""
    return F.when(_col(c) == F.lit("Yes"), F.lit(1.0)).otherwise(F.lit(0.0))


def gender_label(c: ColumnOrName) -> Column:
    """Gender label: 1.0 when the gender is exactly ``F``, else 0.0 (unknown counts as M)."""
    return F.when(_col(c) == F.lit("F"), F.lit(1.0)).otherwise(F.lit(0.0))


def gender_name(c: ColumnOrName) -> Column:
    """Name of a 0/1 gender value: 1.0 is ``Female``, anything else ``Male``."""
    return F.when(_col(c) == F.lit(1.0), F.lit("Female")).otherwise(F.lit("Male"))


def stop_date(c: ColumnOrName) -> Column:
    """Date of a ``MM/DD/YYYY`` text (two-digit month and day, four-digit year); NULL when the
    text has another form or is not a calendar date."""
    x = _col(c)
    return F.when(x.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(x, "MM/dd/yyyy"))


def delay_band(days: Column) -> Column:
    """Band of a recording delay in days: ``unreadable_date`` (NULL), ``before_stop``,
    ``under_30_days``, ``30_to_365_days`` or ``over_365_days``."""
    def band(n: Column) -> Column:
        return (F.when(n.isNull(), F.lit("unreadable_date"))
                .when(n < 0, F.lit("before_stop"))
                .when(n < 30, F.lit("under_30_days"))
                .when(n <= 365, F.lit("30_to_365_days"))
                .otherwise(F.lit("over_365_days")))

    # The one-element array holds the delay, so its dates are read once and not per band.
    return F.get(F.transform(F.array(days), band), F.lit(0))
