"""Tolerant typing of raw trip values.

Raw trip files arrive typed (bigint, double, timestamp) or as all-text legacy
exports. These column functions turn either into the bronze types; a value that
does not parse becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import trim_whitespace

# An optionally signed run of decimal digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal or exponent number, or nan / inf / infinity in any case.
_DOUBLE_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
# yyyy-MM-dd, a space or 'T', HH:mm:ss, optionally '.' and one to six digits.
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def integer_from_text(col: Column) -> Column:
    """Whole-number text (white space around it allowed) as bigint, else NULL."""
    trimmed = trim_whitespace(col)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def double_from_text(col: Column) -> Column:
    """Decimal, exponent, nan or inf text as double, else NULL."""
    trimmed = trim_whitespace(col)
    return F.when(trimmed.rlike(_DOUBLE_TEXT), trimmed.try_cast("double"))


def wall_clock_from_text(col: Column) -> Column:
    """ISO wall-clock text as timestamp_ntz; every other form gives NULL."""
    return F.when(col.rlike(_TIME_TEXT), col.try_cast("timestamp_ntz"))


def to_integer(col: Column, source: T.DataType) -> Column:
    """A value of any source type as bigint; fractions truncate toward zero."""
    if isinstance(source, T.StringType):
        return integer_from_text(col)
    if isinstance(source, T.NullType):
        return F.lit(None).cast("bigint")
    return col.try_cast("bigint")


def to_double(col: Column, source: T.DataType) -> Column:
    """A value of any source type as double; NaN passes through."""
    if isinstance(source, T.StringType):
        return double_from_text(col)
    return col.try_cast("double")


def to_wall_clock(col: Column, source: T.DataType) -> Column:
    """A time of any source type as a zone-less wall-clock timestamp."""
    if isinstance(source, T.StringType):
        return wall_clock_from_text(col)
    if isinstance(source, T.TimestampNTZType):
        return col
    # Instants and dates are read in the session zone (UTC in every job).
    return col.try_cast("timestamp_ntz")


def to_text(col: Column, source: T.DataType) -> Column:
    if isinstance(source, T.StringType):
        return col
    return col.cast("string")


def default_flag(col: Column) -> Column:
    """A NULL or empty store-and-forward flag becomes 'Unknown'."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit("Unknown"))
