"""Top-1 per key as an aggregation rather than a ranked window.

``max(struct(order..., rest...))`` picks, per key, the row whose ordering tuple
is greatest with every field compared descending and nulls last (Spark orders
null below any value inside a struct).  Because it is an ordinary aggregate it
is combined map-side before the shuffle, so a key holding a large share of the
rows never lands whole in one task, and the same expression works unchanged as
a streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
    tie_break: Sequence[str] = (),
    require: Sequence[str] = (),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Keep exactly one row per ``keys``.

    The kept row has the greatest ``order_by`` values, then ``tie_break``
    values, all descending with nulls last; any carried column not named there
    breaks remaining ties, so the result never depends on row order.
    ``require`` names ordering columns that must be non-null in the kept row;
    keys whose winner has a null there give no row.  ``carry`` limits the
    carried columns (default: every non-key column).  Keys may be expressions
    (use ``.alias``); they come out as columns.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    rest = carry if carry is not None else [c for c in df.columns if c not in key_names]
    ordered = list(dict.fromkeys([*order_by, *tie_break, *rest]))
    ordered = [c for c in ordered if c not in key_names]
    winners = df.groupBy(*key_cols).agg(F.max(F.struct(*ordered)).alias(_WINNER))
    out_keys = [c for c in winners.columns if c != _WINNER]
    out = winners.select(*out_keys, *[F.col(_WINNER)[c].alias(c) for c in ordered])
    for c in require:
        out = out.where(F.col(c).isNotNull())
    return out
