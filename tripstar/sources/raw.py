"""Readers of the raw inputs: trip files as delivered and zone reference rows.

Raw trip files come in two physical layouts: typed monthly files and legacy
exports where every field is text. Each group of like-typed files is read with
its own schema and coerced column by column to the canonical raw types, so one
bad value never fails a load; columns a layout lacks are filled with NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import functions as tf
from ..schemas import (
    DELIVERY_COLUMNS,
    DOUBLE_COLUMNS,
    FLAG_COLUMN,
    INTEGER_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)

TYPED_TRIPS = "trip_records"
TEXT_TRIPS = "trip_records_text"
ZONES = "zone_lookup"
# Added column: the name of the file that a row was read from.
FILE_NAME = "_file_name"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_files(spark: SparkSession, *paths: str, with_name: bool = False) -> DataFrame:
    """Trip files of one schema at paths or globs, keeping only the named trip columns.

    Column pruning reaches the Parquet scan: other columns are never read.
    With ``with_name``, ``FILE_NAME`` tells which file a row is from.
    """
    df = spark.read.parquet(*paths)
    keep = [c for c in TRIP_COLUMNS + DELIVERY_COLUMNS if c in df.columns]
    return df.select(*keep, *([F.col("_metadata.file_name").alias(FILE_NAME)] if with_name else []))


def canonical_trips(df: DataFrame) -> DataFrame:
    """Coerce one like-typed group of raw trip rows to the canonical raw types.

    Integers are bigint (fractions truncate, text must be whole digits), the
    times are zone-less wall-clock timestamps, measures and codes are double
    (NaN passes) and the flag stays text. Absent trip columns become NULL.
    Delivery columns, when present, pass through.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in TRIP_COLUMNS:
        source = types.get(name)
        if source is None:
            kind = (
                "bigint" if name in INTEGER_COLUMNS
                else "timestamp_ntz" if name in TIME_COLUMNS
                else "string" if name == FLAG_COLUMN
                else "double"
            )
            cols.append(F.lit(None).cast(kind).alias(name))
        elif name in INTEGER_COLUMNS:
            cols.append(tf.to_integer(F.col(name), source).alias(name))
        elif name in TIME_COLUMNS:
            cols.append(tf.to_wall_clock(F.col(name), source).alias(name))
        elif name == FLAG_COLUMN:
            cols.append(tf.to_text(F.col(name), source).alias(name))
        else:
            assert name in DOUBLE_COLUMNS
            cols.append(tf.to_double(F.col(name), source).alias(name))
    extra = [F.col(c) for c in [*DELIVERY_COLUMNS, FILE_NAME] if c in types]
    return df.select(*cols, *extra)


def _layouts(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The names and types of each file's columns, from its footer alone."""
    for batch in paths:
        layouts = []
        for path in batch["path"]:
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                layouts.append(" ".join(f"{f.name}:{f.type}" for f in pq.read_schema(file) if f.name in TRIP_COLUMNS + DELIVERY_COLUMNS))
        yield pd.DataFrame({"path": batch["path"], "layout": layouts})


def files_by_layout(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """Group Parquet files whose trip columns have the same names and types.

    Tasks read the footers, so that planning does not slow down with the number of files.
    """
    slices = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame([(file,) for file in files], "path string").repartition(slices)
    found = paths.mapInPandas(_layouts, "path string, layout string").groupBy("layout").agg(F.sort_array(F.collect_list("path")))
    return [row[1] for row in found.sort("layout").collect()]


def trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Canonical rows of all trip files at a path or pattern, however their columns and types differ.

    Files are read in groups of one layout each, since Parquet readers apply a
    single schema to all files of a read: a column that one file lacks, or
    types differently, would be lost or fail.
    """
    files = spark.read.parquet(path).inputFiles()
    groups = files_by_layout(spark, files) if len(files) > 1 else []
    if len(groups) < 2:
        return canonical_trips(read_trip_files(spark, path, with_name=True))
    return reduce(DataFrame.unionByName, (canonical_trips(read_trip_files(spark, *group, with_name=True)) for group in groups))


def _canonical_files(spark: SparkSession, path: str) -> DataFrame:
    return trip_files(spark, path).drop(FILE_NAME)


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the typed monthly trip files, with their delivery columns."""
    return _canonical_files(spark, table_path(data_dir, TYPED_TRIPS))


def text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the all-text legacy trip files, coerced to the raw types."""
    return _canonical_files(spark, table_path(data_dir, TEXT_TRIPS))


def all_trips(spark: SparkSession, data_dir: str, with_kind: bool = False) -> DataFrame:
    """Typed and text trip rows together; optionally tagged with file_kind."""
    typed = typed_trips(spark, data_dir)
    text = text_trips(spark, data_dir)
    if with_kind:
        typed = typed.withColumn("file_kind", F.lit("typed"))
        text = text.withColumn("file_kind", F.lit("text"))
    return typed.unionByName(text)


def zone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone reference rows as delivered (untrimmed, with their stamps)."""
    df = spark.read.parquet(table_path(data_dir, ZONES))
    return df.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
        F.col("ingestion_ts").cast(T.TimestampType()).alias("ingestion_ts"),
    )
