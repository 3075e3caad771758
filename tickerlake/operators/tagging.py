"""Rule-based row tagging.

A rule names a tag, the rows it applies to (a statement) and the values one
column must equal after normalisation.  Rules apply independently, so one row
may take several tags; all rules are evaluated in one projection and the
matches exploded, with no pass per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    tag: str
    statement: str
    column: str
    values: tuple[str, ...]


def tag_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    normalise: Callable[[Column], Column],
    statement_col: str = "statement",
    tag_col: str = "CONTA",
) -> DataFrame:
    """One row per (input row, matching rule) with the rule's tag in ``tag_col``.

    Rows matching no rule are dropped; a rule with no values is skipped.
    """
    live = [r for r in rules if r.values]
    if not live:
        return df.withColumn(tag_col, F.lit(None).cast("string")).where(F.lit(False))
    normalised: dict[str, Column] = {}
    hits = []
    for r in live:
        if r.column not in normalised:
            normalised[r.column] = normalise(F.col(r.column))
        cond = (F.col(statement_col) == F.lit(r.statement)) & normalised[r.column].isin(*r.values)
        hits.append(F.when(cond, F.lit(r.tag)))
    return df.withColumn(tag_col, F.explode(F.array_compact(F.array(*hits))))
