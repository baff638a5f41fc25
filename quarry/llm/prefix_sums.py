"""Running sums inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Key ranges per group.
SLICES = 4096


def running_sums(rows: DataFrame, group: str, value: str, per_group: DataFrame) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over the earlier rows of the same group.

    Rows lie in the order of their random column ``key``, then ``id``. A group is cut in slices by key: one sum
    per slice gives where the slice starts, and a window runs inside each slice only. ``rows`` should be a
    written table, as it is read twice. ``per_group`` (``group`` and other columns) is joined on the way.
    """
    sliced = rows.withColumn("slice", F.pmod("key", F.lit(SLICES)))
    order = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(group, "slice").agg(F.sum(value).alias("slice_sum")).withColumn(
        "_start", F.coalesce(F.sum("slice_sum").over(order), F.lit(0)))
    known = per_group.withColumnRenamed(group, "_group")
    starts = starts.join(known, F.col(group).eqNullSafe(F.col("_group"))).drop("_group", "slice_sum").withColumnsRenamed(
        {group: "_group", "slice": "_slice"})
    inside = Window.partitionBy(group, "slice").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("slice") == F.col("_slice"))).withColumn(
        "before", F.col("_start") + F.col("_inside")).drop("_group", "_slice", "slice", "_start", "_inside")
