"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, U+00A0, U+3000, ...).
# (?U) turns \s into the Unicode White_Space class; plain TRIM only strips
# ASCII spaces and would keep tabs and non-breaking spaces.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_whitespace(col: Column) -> Column:
    """Remove all Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def has_edge_whitespace(col: Column) -> Column:
    """True when trimming would change the text; NULL for NULL text."""
    return trim_whitespace(col) != col
