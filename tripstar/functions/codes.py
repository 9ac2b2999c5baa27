"""Decoding of numeric trip codes into labels, and passenger-count checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import UNKNOWN_LABEL


def decode(col: Column, labels: Mapping[int, str], default: str = UNKNOWN_LABEL) -> Column:
    """Label of a numeric code, compared as double (so 1.5 is unknown)."""
    expr = None
    for code, label in labels.items():
        cond = col.cast("double") == F.lit(float(code))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def normalize_flag(col: Column) -> Column:
    """'y' is Yes and 'n' is No in either case; anything else Unknown. No trimming."""
    lowered = F.lower(col)
    return F.when(lowered == "y", "Yes").when(lowered == "n", "No").otherwise("Unknown")


def round_to_long(col: Column) -> Column:
    """Round half away from zero to bigint; NaN, infinity and overflow give NULL."""
    as_double = col.cast("double")
    finite = ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return F.when(finite, F.round(as_double).try_cast("bigint"))


def clean_passenger_count(col: Column) -> Column:
    """The rounded count when it is above zero, else NULL; counts above 6 stay."""
    n = round_to_long(col)
    return F.when(n > 0, n)


def passenger_count_status(col: Column) -> Column:
    """missing, invalid, zero_reported, valid (1-6) or out_of_range; first match wins."""
    n = round_to_long(col)
    return (
        F.when(col.isNull(), "missing")
        .when(n.isNull(), "invalid")
        .when(n == 0, "zero_reported")
        .when(n.between(1, 6), "valid")
        .otherwise("out_of_range")
    )


def null_if_negative(col: Column) -> Column:
    """Negative amounts become NULL; zero, positive and NaN pass."""
    return F.when(col < 0, F.lit(None)).otherwise(col)
