"""Generic relational operators built from Spark's own.

They take column names as arguments; the domain plans supply the names.
"""

from tickerlake.operators.fill import backward_fill, fill_both_ways, forward_fill
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.pivot import pivot_exact
from tickerlake.operators.rank import rank_within
from tickerlake.operators.sort import sort_rows
from tickerlake.operators.tagging import Rule, tag_rows

__all__ = [
    "Rule", "backward_fill", "fill_both_ways", "forward_fill",
    "latest_per_key", "pivot_exact", "rank_within", "sort_rows", "tag_rows",
]
