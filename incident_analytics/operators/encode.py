"""Table-level rule encoding: the integer code columns of every stop row in one projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics import schema
from incident_analytics.functions import codes


def code_expressions(evening_code: int = schema.EVENING_CODE,
                     strict: bool = False) -> dict[str, Column]:
    """Code column name to its expression over the raw record fields."""
    exprs: dict[str, Column] = {
        "day_part": codes.day_part("time_of_stop", evening_code, strict),
        "vehicle_code": codes.vehicle_code("vehicle_type", strict),
        "model_year": codes.model_year("year", strict=strict),
        "race_code": codes.race_code("race"),
        "gender_code": codes.gender_code("gender"),
        "violation_code": codes.violation_code("violation_type"),
    }
    for flag in schema.FLAG_COLUMNS:
        exprs[flag] = codes.yes_no(flag)
    return exprs


def encode(df: DataFrame, keep: Sequence[str] = ("stop_id", "charge"),
           code_columns: Sequence[str] = schema.CODE_COLUMNS,
           evening_code: int = schema.EVENING_CODE, strict: bool = False) -> DataFrame:
    """``keep`` columns followed by the requested code columns, in one select.

    Flag columns are replaced by their codes under the same name.
    """
    exprs = code_expressions(evening_code, strict)
    return df.select(*keep, *[exprs[c].alias(c) for c in code_columns])


def code_distribution(encoded: DataFrame,
                      code_columns: Sequence[str] = schema.CODE_COLUMNS) -> DataFrame:
    """Rows per code column and code value.

    The code columns are unpivoted into ``(code_column, code)`` pairs and counted; partial
    counts are combined before the shuffle, so each task sends at most one row per pair.
    """
    pairs = encoded.unpivot([], list(code_columns), "code_column", "code")
    return pairs.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("rows"))


def out_of_state_rows(df: DataFrame, keep: Sequence[str] = ("stop_id", "charge"),
                      state: str = "state", home: str = schema.HOME_STATE) -> DataFrame:
    """Rows with a well-formed two-character state, flagged 0 at home and 1 elsewhere."""
    return (df.where(codes.well_formed_state(state))
            .select(*keep, state, codes.out_of_state(state, home).alias("out_of_state")))
