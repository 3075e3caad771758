"""Column expressions shared by the operators."""

from tickerlake.functions.calendar import next_quarter, year_quarter
from tickerlake.functions.money import scale_currency
from tickerlake.functions.text import (
    UNICODE_SPACE_CLASS,
    file_name,
    normalize_label,
    statement_of_member,
    ticker_from_path,
)

__all__ = [
    "UNICODE_SPACE_CLASS", "file_name", "next_quarter", "normalize_label",
    "scale_currency", "statement_of_member", "ticker_from_path", "year_quarter",
]
