"""Positions in a global sort order, computed without sending a group to one task.

A dictionary rank or a "first position in the sorted list" is an exclusive prefix sum over a
sort order: the number (or total weight) of rows that sort strictly before a row. A window
function over the whole order would put every row of a group into one task, and a group here
is a whole column's dictionary, which grows with the data. Instead:

1. range-partition the rows by (group, order), so each task gets one slice of the order;
2. take running sums inside each (slice, group) with a window; a slice holds about
   1/partitions of the rows;
3. checkpoint, which fixes the slice each row went to (range bounds come from sampling, so a
   recomputation could draw them differently);
4. total each (slice, group): a table with at most one row per slice and group;
5. offset each slice by the totals of the slices before it, and add.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.session import checkpoint_dir, shuffle_partitions


def exclusive_prefix_sum(df: DataFrame, order_by: Sequence[Column],
                         weight: Column | None = None, group_by: Sequence[str] = (),
                         out: str = "offset", total_out: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row by default) over the rows of the same
    ``group_by`` group that sort strictly before the row in ``order_by``.

    ``order_by`` must be a total order within a group, so that "before" is well defined.
    With ``total_out``, also add the group's total weight.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_partitions(spark)
    groups = list(group_by)
    data = df.withColumn("_weight", (weight if weight is not None else F.lit(1)).cast("long"))
    ranged = (data.repartitionByRange(n, *[F.col(g) for g in groups], *order_by)
              .withColumn("_slice", F.spark_partition_id()))
    inside = (Window.partitionBy("_slice", *groups).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranged = ranged.withColumn(
        "_local", F.coalesce(F.sum("_weight").over(inside), F.lit(0)).cast("long"))
    ranged = ranged.checkpoint()

    slices = ranged.groupBy("_slice", *groups).agg(F.sum("_weight").alias("_slice_total"))
    earlier = (Window.partitionBy(*groups).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn(
        "_base", F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).cast("long"))
    extra = []
    if total_out:
        slices = slices.withColumn(
            total_out, F.sum("_slice_total").over(Window.partitionBy(*groups)).cast("long"))
        extra = [total_out]
    slices = slices.select("_slice", *groups, "_base", *extra)
    return (ranged.join(slices, ["_slice", *groups])
            .withColumn(out, F.col("_base") + F.col("_local"))
            .drop("_slice", "_local", "_base", "_weight"))
