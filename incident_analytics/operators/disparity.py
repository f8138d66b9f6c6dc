"""Outcome rates of groups against the rates that their mix of cases lets one expect.

This is indirect standardisation: every case is expected to have the outcome as often as all
cases of its kind do, so a group is compared with others on the same kinds of cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outcome_disparity(cases: DataFrame, group: str, kind: str, outcome: Column) -> DataFrame:
    """Per ``group``: ``cases``, those with the ``outcome``, ``share``, ``expected_share`` and
    ``ratio`` of the two (NULL where nothing is expected).

    Expected outcomes add up to all outcomes over the groups. One aggregation, combined map-side,
    reduces the cases to counts by kind and group; the rest works on those counts.
    """
    counts = cases.groupBy(group, kind).agg(F.count("*").alias("n"),
                                            F.count_if(outcome).alias("hits"))
    kinds = Window.partitionBy(kind)
    expected = F.col("n") * (F.sum("hits").over(kinds) / F.sum("n").over(kinds))
    totals = counts.withColumn("expected", expected).groupBy(group).agg(
        F.sum("n").alias("cases"), F.sum("hits").alias("outcomes"),
        F.sum("expected").alias("_expected"))
    share, expected_share = F.col("outcomes") / F.col("cases"), F.col("_expected") / F.col("cases")
    return totals.select(group, "cases", "outcomes", share.alias("share"),
                         expected_share.alias("expected_share"),
                         F.try_divide(share, expected_share).alias("ratio"))
