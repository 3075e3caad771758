"""Exact ranks inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import reliable_checkpoint


def rank_within(df: DataFrame, group: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Add RANK (from 1) of each row in its group and SIZE, the group's rows.

    The rows are cut into ranges of the whole order, ranked inside each range and
    moved on by the sizes of the ranges before it, so that no group, however
    large, is sorted by one task.  ``order_by`` must leave no ties.
    """
    sliced = df.repartitionByRange(*group, *order_by).withColumn("_slice", F.spark_partition_id())
    sliced = reliable_checkpoint(sliced)
    groups = Window.partitionBy(*group)
    sizes = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_slice", F.sum("_n").over(groups).alias("SIZE"),
        (F.sum("_n").over(groups.orderBy("_slice")) - F.col("_n")).alias("_before"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order_by))
    ranked = sliced.withColumn("_inside", inside).join(sizes, [*group, "_slice"])
    return ranked.withColumn("RANK", F.col("_before") + F.col("_inside")).drop("_slice", "_before", "_inside")
