"""Ascending sorts with nulls first, the order exports and reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """A global ascending sort on ``keys``, nulls first (a range shuffle, then
    local sorts)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
