"""Exact values at given ranks in groups of any size, by counting ranges of values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import reliable_checkpoint

#: Ranges that each pass cuts the values left into.
RANGES = 1000


def values_at_ranks(rows: DataFrame, group: Sequence[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per group with its number of values N and, for each name in ``ranks``, the value at that rank.

    A rank is a function of N and counts from 1, the smallest value; equal values each count.  Nulls
    in ``value`` are left out, nulls in ``group`` are equal; values must be finite.

    Each pass counts the values in equal ranges between the lowest and the highest one left, then
    goes on inside the range that holds the rank, until only one value is left there.  Counts are combined
    before the shuffle, so no task holds a group.
    """
    rows = reliable_checkpoint(rows.where(F.col(value).isNotNull()).select(F.struct(*group).alias("group"), F.col(value).cast("double").alias("value")))
    sizes = rows.groupBy("group").agg(F.count("*").alias("N"), F.min("value").alias("low"), F.max("value").alias("high"))
    named = F.array(*[F.struct(F.lit(name).alias("name"), rank(F.col("N")).cast("long").alias("rank")) for name, rank in ranks.items()])
    left = reliable_checkpoint(sizes.select("group", "N", F.inline(named), "low", "high"))
    place = F.floor(RANGES * ((F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))))
    upto = Window.partitionBy("group", "name").orderBy("range")
    done = left.where("low = high")
    while not (left := left.where("low < high")).isEmpty():
        inside = rows.join(left, "group").where("value BETWEEN low AND high").groupBy("group", "N", "name", "rank", place.alias("range")).agg(
            F.count("*").alias("held"), F.min("value").alias("low"), F.max("value").alias("high")
        ).withColumn("before", F.sum("held").over(upto) - F.col("held"))
        found = inside.where("rank > before AND rank <= before + held")
        left = reliable_checkpoint(found.select("group", "N", "name", (F.col("rank") - F.col("before")).alias("rank"), "low", "high"))
        done = done.unionByName(left.where("low = high"))
    return done.groupBy("group", "N").pivot("name", list(ranks)).agg(F.first("low")).select("group.*", "N", *ranks)
