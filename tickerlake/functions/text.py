"""Text expressions: label normalisation, file names, tickers and statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property (tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space), as a regular-expression class.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
EDGE_SPACE_PATTERN = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_c(c), EDGE_SPACE_PATTERN, "")


def normalize_label(c: Column | str) -> Column:
    """Lower case with surrounding Unicode white space removed; accents and
    composition form are kept, inner white space is untouched."""
    return F.lower(strip_unicode_space(c))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_c(path), "/", -1)


def ticker_from_path(path: Column | str) -> Column:
    """Upper-cased ticker of a landed price payload path.

    The file name is ``stock_price_<ticker>.json``; a path of any other form
    gives null.
    """
    t = F.regexp_extract(file_name(path), r"^stock_price_(.*)\.json$", 1)
    return F.when(t != "", F.upper(t))


# Statement codes inside CSV member names, and the statement each one names.
STATEMENT_TAGS = [("_BPA_", "bpa"), ("_BPP_", "bpp"), ("_DRE_", "dre")]
CONSOLIDATED_TAG = "_con_"


def statement_of_member(member: Column | str) -> Column:
    """'bpa', 'bpp' or 'dre' from a member name such as
    ``itr_cia_aberta_DRE_con_2021.csv``; null for other members."""
    m = _c(member)
    expr = None
    for tag, name in STATEMENT_TAGS:
        expr = F.when(m.contains(tag), F.lit(name)) if expr is None else expr.when(m.contains(tag), F.lit(name))
    return expr
