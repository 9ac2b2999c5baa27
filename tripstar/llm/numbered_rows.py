"""A number for every row, for tables whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(table: DataFrame, path: str) -> DataFrame:
    """Rows (row, doc): a number of its own, and all columns of the table as a struct.

    They are written to ``path`` and read again, so that the numbers stay the
    same in every later use.
    """
    table.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in table.columns)).alias("doc")).write.parquet(path)
    return table.sparkSession.read.parquet(path)
