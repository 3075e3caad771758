"""Calendar labels: year and quarter of a date, and of the following quarter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_quarter(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and quarter (1-4) of ``date``; null for a null date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d), F.quarter(d)


def next_quarter(date: Column | str) -> tuple[Column, Column]:
    """Year and quarter of the quarter after the one ``date`` falls in.

    Adding three months moves every day of a quarter into the next one
    (31 December becomes 31 March), so quarter 4 rolls to quarter 1 of the
    following year.
    """
    d = F.col(date) if isinstance(date, str) else date
    return year_quarter(F.add_months(d, 3))
