"""Association rules: which items occur together in the same group.

Frequent item sets come from ``pyspark.ml``'s parallel FP-growth, which ships compact prefix
trees between tasks instead of pairs of items. Everything after it works on the table of
frequent sets, which holds each set once with its exact count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.session import work_path
from incident_analytics.sources.tables import write_table

_SETS = "items array<string>, groups bigint"


def frequent_sets(rows: DataFrame, group: str, item: str,
                  least_share: int = 1000) -> tuple[DataFrame, int]:
    """Item sets held by at least one group in ``least_share``, and the number of groups.

    A group's items count once however often they are repeated, and a NULL item is none. The
    limit is exact: a set is listed if ``count * least_share >= groups``. Returns a written
    table of ``items`` (in code-point order) and ``groups``.
    """
    spark = rows.sparkSession
    baskets = (rows.groupBy(group).agg(F.collect_set(item).alias("items"))
               .select("items").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        total = baskets.count()
        if not total:
            return spark.createDataFrame([], _SETS), 0
        least = -(-total // least_share)
        # Half a group below the limit, so that rounding can't move it to another count.
        miner = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total)
        found = miner.fit(baskets).freqItemsets.select(
            F.array_sort("items").alias("items"), F.col("freq").alias("groups"))
        return write_table(found, work_path(spark, "frequent-sets")), total
    finally:
        baskets.unpersist()


def association_rules(rows: DataFrame, group: str, item: str,
                      least_share: int = 1000) -> DataFrame:
    """Rules ``antecedent`` (items) to ``consequent`` (one more item) over frequent sets.

    ``groups`` counts the groups that hold all items of the rule. ``confidence`` is their share
    among the groups holding the antecedent; ``lift`` is confidence over the consequent's own
    share of all groups. Every subset of a frequent set is frequent, so both joins find their
    row. An empty table has no rules.
    """
    sets, total = frequent_sets(rows, group, item, least_share)
    rules = sets.where(F.size("items") > 1).select(
        "items", "groups", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "groups")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("groups").alias("_held"))
    singles = sets.where(F.size("items") == 1).select(
        F.get("items", F.lit(0)).alias("consequent"), F.col("groups").alias("_common"))
    confidence = F.col("groups") / F.col("_held")
    return rules.join(antecedents, "antecedent").join(singles, "consequent").select(
        "antecedent", "consequent", "groups", confidence.alias("confidence"),
        (confidence / (F.col("_common") / F.lit(total))).alias("lift"))
