"""Long-to-wide pivots.

``pivot_exact`` turns (index, name, value) rows into one column per name
without choosing between conflicting values: equal values merge and two
different values for one cell fail the job.  It is written as conditional
aggregates over a known name list, so it is one hash aggregation with
map-side combining and no extra job to discover the names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_exact(
    df: DataFrame,
    index: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence[str],
    on_conflict: str = "error",
) -> DataFrame:
    """One row per ``index`` with a column per name in ``names``.

    A cell holds the value of the row tagged with that name, or null when no row
    is.  Rows repeating a value merge.  Two different values for one cell -
    a null beside a number counts as different - raise an error, unless
    ``on_conflict='max'`` asks for the greatest.
    """
    if on_conflict not in ("error", "max"):
        raise ValueError("on_conflict must be 'error' or 'max'")
    aggs = []
    for i, n in enumerate(names):
        hit = F.col(name_col) == F.lit(n)
        v = F.when(hit, F.col(value_col))
        aggs += [
            F.max(v).alias(f"__max{i}"),
            F.min(v).alias(f"__min{i}"),
            F.count(F.when(hit, F.lit(1))).alias(f"__rows{i}"),
            F.count(v).alias(f"__vals{i}"),
        ]
    wide = df.groupBy(*index).agg(*aggs)
    cells = []
    for i, n in enumerate(names):
        mx, mn, rows, vals = (F.col(f"__{p}{i}") for p in ("max", "min", "rows", "vals"))
        conflict = (mx != mn) | ((vals > 0) & (vals < rows))
        if on_conflict == "error":
            msg = F.concat(
                F.lit(f"pivot_exact: different values for one cell of {n} at "),
                F.to_json(F.struct(*[F.col(c) for c in index])),
            )
            cell = F.when(conflict, F.raise_error(msg).cast(df.schema[value_col].dataType)).otherwise(mx)
        else:
            cell = mx
        cells.append(cell.alias(n))
    return wide.select(*index, *cells)
