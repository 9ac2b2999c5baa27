"""High-water marks and incremental reads.

Progress of every load is the largest ``ingestion_ts`` already in its target;
there is no separate state store. Marks are brought to the driver as one
epoch-microsecond number and turned back into a literal, so a filter on a
mark is a plain comparison that reaches the Parquet scan (row groups and
partitions outside the range are skipped).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_MICROS = 0


def high_water_mark(df: DataFrame, column: str = "ingestion_ts") -> int:
    """Largest value of ``column`` in epoch microseconds; 1970-01-01 when empty."""
    value = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    return EPOCH_MICROS if value is None else int(value)


def mark_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def since(
    df: DataFrame,
    mark: int,
    inclusive: bool,
    column: str = "ingestion_ts",
    date_column: str | None = None,
) -> DataFrame:
    """Rows at or after (``inclusive``) or strictly after the mark.

    With ``date_column`` (the UTC date of ``column``, a partition column) a
    matching date predicate is added so whole partitions are pruned.
    """
    ts = mark_literal(mark)
    cond = F.col(column) >= ts if inclusive else F.col(column) > ts
    if date_column:
        cond = cond & (F.col(date_column) >= F.to_date(ts))
    return df.where(cond)


def merge_rows(target: DataFrame, source: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """Upsert as a relation: target rows whose key is not in source, plus all source rows.

    Equal to a MERGE that overwrites matched rows and inserts the rest while
    keys are unique on both sides; NULL keys never match. ``keys`` may hold the
    source's keys if they are cheaper to read there.
    """
    keys = (source if keys is None else keys).select(key).where(F.col(key).isNotNull())
    return target.join(keys, key, "left_anti").unionByName(source.select(*target.columns))


def keep_earlier_dates(target: DataFrame, source: DataFrame, key: str, column: str) -> DataFrame:
    """Source rows whose ``column`` lists the ingestion dates of all versions that they replace."""
    known = target.select(key, F.array_union(column, F.array("ingestion_date")).alias("_known"))
    listed = F.coalesce(F.col("_known"), F.col(column)).alias(column)
    return source.join(known, key, "left").select(*[listed if c == column else F.col(c) for c in source.columns])
