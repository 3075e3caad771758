"""Currency scaling of filed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale label of values filed in thousands; compared exactly, case included.
THOUSANDS = "MIL"


def scale_currency(value: Column | str = "VL_CONTA", scale: Column | str = "ESCALA_MOEDA") -> Column:
    """Value in currency units: times 1000 when the scale is exactly 'MIL'.

    Any other scale ('mil', 'UNIDADE', null) leaves the value unchanged; per-share
    lines are scaled like the rest, as filed.
    """
    v = F.col(value) if isinstance(value, str) else value
    s = F.col(scale) if isinstance(scale, str) else scale
    return F.when(s == F.lit(THOUSANDS), v * F.lit(1000.0)).otherwise(v)
