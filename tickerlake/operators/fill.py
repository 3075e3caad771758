"""Forward and backward fills of one column within groups.

Both use a running frame (unbounded preceding to the current row); the backward
fill runs the same frame over the reversed order, which stays linear where an
unbounded-following frame would be quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _frame(partition_by: Sequence[str], order_by: Sequence[Column]):
    return Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)


def forward_fill(df: DataFrame, column: str, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """A null takes the nearest earlier non-null value, without limit."""
    w = _frame(partition_by, [F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def backward_fill(df: DataFrame, column: str, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """A null takes the nearest later non-null value, without limit."""
    w = _frame(partition_by, [F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def fill_both_ways(df: DataFrame, column: str, partition_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Forward fill, then backward fill of what is still null (leading nulls).

    Both windows share the partitioning, so Spark shuffles once and sorts twice.
    """
    return backward_fill(forward_fill(df, column, partition_by, order_by), column, partition_by, order_by)
