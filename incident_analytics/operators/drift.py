"""How far the values of a new table depart from those of a loaded one, field by field."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exact for tables of up to 10**18 rows: shares are compared as products of counts.
_COUNT, _PRODUCT = "decimal(18,0)", "decimal(38,0)"


def field_drift(loaded: DataFrame, new: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per field: ``field``, ``drift``, ``new_share``, ``top_value``.

    A value's shift is the difference between its shares of the two tables' rows. ``drift`` is half
    the sum of all shifts, from 0 (same shares) to 1 (no value in common). ``new_share`` is the share
    of the new rows whose value no loaded row has, and ``top_value`` the value with the largest
    shift (ties: first in code-point order), NULL without drift. NULL counts as ``''``. If a table
    has no rows, the three are NULL.

    Both tables are counted by field and value in one aggregation, combined before its shuffle.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(F.lit(side).alias("side"), F.inline(F.array(*[F.struct(
            F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("value"))
            for f in fields])))

    counts = values(loaded, "loaded").unionByName(values(new, "new")).groupBy("field", "value").agg(
        *[F.count_if(F.col("side") == side).cast(_COUNT).alias(side) for side in ("loaded", "new")])
    loaded_rows, new_rows = (rows.agg(F.count("*").cast(_COUNT)).scalar() for rows in (loaded, new))
    shift = F.abs((F.col("loaded") * new_rows).cast(_PRODUCT)
                  - (F.col("new") * loaded_rows).cast(_PRODUCT)).cast(_PRODUCT)
    unseen = F.when(F.col("loaded") == 0, (F.col("new") * loaded_rows).cast(_PRODUCT))
    found = counts.withColumn("shift", shift).groupBy("field").agg(
        F.sum("shift").cast("double").alias("shifts"),
        (2 * F.coalesce(F.sum(unseen), F.lit(0))).cast("double").alias("unseen"),
        F.min(F.struct((-F.col("shift")).alias("order"), "value"))["value"].alias("top"))
    rows = (2 * (loaded_rows * new_rows).cast(_PRODUCT)).cast("double")
    names = loaded.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("field"))
    both = names.join(found, "field", "left").withColumn("rows", rows)
    usable = F.col("rows") > 0
    return both.select("field", F.when(usable, F.col("shifts") / F.col("rows")).alias("drift"),
                       F.when(usable, F.col("unseen") / F.col("rows")).alias("new_share"),
                       F.when(usable & (F.col("shifts") > 0), F.col("top")).alias("top_value"))
