"""Clean names from recorded spellings: tidy case and spaces, and complete cut-off names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length at which recorded names may have been cut off.
CUT_LENGTH = 4


def tidy(name: str) -> Column:
    """``name`` in upper case, without outer spaces and with single inner ones; NULL if blank."""
    text = F.regexp_replace(F.trim(F.upper(name)), " +", " ")
    return F.when(text != "", text)


def clean_names(rows: DataFrame, name: str, clean: str, cut_length: int = CUT_LENGTH) -> DataFrame:
    """Each distinct ``name`` with its ``clean`` form and its number of ``rows``.

    The clean form is the tidy one. A tidy form of exactly ``cut_length`` characters is taken for
    a cut-off name if a longer form starts with it and has more rows; the longer form with the
    most rows (ties: first in code-point order) then replaces it. NULL and blank names have none.

    The table is counted once, combined map-side. Short forms find their longer ones by an
    equi-join on the first characters, and only each beginning's best form takes part.
    """
    spelled = rows.groupBy(name).agg(F.count("*").alias("rows")).withColumn("_form", tidy(name))
    forms = spelled.where("_form IS NOT NULL").groupBy("_form").agg(F.sum("rows").alias("_rows"))
    length = F.length("_form")
    longer = forms.where(length > cut_length).groupBy(
        F.substring("_form", 1, cut_length).alias("_form")).agg(
        F.min(F.struct((-F.col("_rows")).alias("order"), F.col("_form").alias("form"))).alias("_best"))
    completed = forms.where(length == cut_length).join(longer, "_form").where(
        -F.col("_best.order") > F.col("_rows")).select("_form", F.col("_best.form").alias("_full"))
    return spelled.join(completed, "_form", "left").select(
        name, F.coalesce("_full", "_form").alias(clean), "rows")
