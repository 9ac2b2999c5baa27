"""Streaming readers of landed trip and zone files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import BRONZE_ZONES, TRIP_COLUMNS
from ..sources.raw import canonical_trips

# Layouts of the landed files: typed monthly files and all-text legacy files.
TYPED_FILE = T.StructType(
    [
        T.StructField(
            name,
            T.LongType() if name in ("VendorID", "PULocationID", "DOLocationID")
            else T.TimestampNTZType() if name.startswith("lpep_")
            else T.StringType() if name == "store_and_fwd_flag"
            else T.DoubleType(),
        )
        for name in TRIP_COLUMNS
    ]
    + [T.StructField("source_file", T.StringType()), T.StructField("delivered_at", T.TimestampType())]
)
TEXT_FILE = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRIP_COLUMNS if name != "cbd_congestion_fee"]
    + [T.StructField("source_file", T.StringType()), T.StructField("delivered_at", T.TimestampType())]
)


def trip_file_stream(spark: SparkSession, typed_dir: str, text_dir: str) -> DataFrame:
    """Canonical raw trip rows of files landing in two folders.

    Each folder holds one file layout and is read with its own schema; every
    landed delivery is a sub-folder. Rows of both are coerced to the raw types
    and unioned, so a micro-batch holds whatever landed since the last one.
    """
    typed = spark.readStream.schema(TYPED_FILE).parquet(f"{typed_dir.rstrip('/')}/*")
    text = spark.readStream.schema(TEXT_FILE).parquet(f"{text_dir.rstrip('/')}/*")
    return canonical_trips(typed).unionByName(canonical_trips(text))


def zone_file_stream(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Zone reference rows of deliveries landing as sub-folders of ``zone_dir``."""
    return spark.readStream.schema(BRONZE_ZONES).parquet(f"{zone_dir.rstrip('/')}/*")


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """New files appended to a table's folder, as a stream of rows."""
    return spark.readStream.schema(schema).parquet(path)
