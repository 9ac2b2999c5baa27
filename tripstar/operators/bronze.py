"""Raw trip rows to bronze: validate times, derive the record id, stamp the load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import functions as tf
from ..schemas import BRONZE_TRIPS, DELIVERY_KEY, TIME_COLUMNS, TRIP_COLUMNS

PICKUP, DROPOFF = TIME_COLUMNS


def valid_times() -> Column:
    """Both times present and pickup not after dropoff (equal times stay).

    NULL times make the comparison NULL, so such rows fall out of a filter.
    """
    return F.col(PICKUP) <= F.col(DROPOFF)


def bad_times() -> Column:
    """The complement of :func:`valid_times`: a NULL time or dropoff before pickup."""
    return F.col(PICKUP).isNull() | F.col(DROPOFF).isNull() | (F.col(DROPOFF) < F.col(PICKUP))


def delivery_key() -> Column:
    """Names a delivery: its landing time in epoch microseconds, then the hashed file name."""
    stamp = F.coalesce(F.unix_micros("delivered_at"), F.lit(0)).cast("string")
    return F.concat_ws("-", stamp, F.md5(F.coalesce("source_file", F.lit("")))).alias(DELIVERY_KEY)


def to_bronze(
    raw: DataFrame, ingestion_ts: Column | None = None, with_delivery: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Bronze rows of canonical raw trips (see ``sources.raw.canonical_trips``).

    Rows with a missing time or pickup after dropoff are dropped; every other
    row is kept, repeats included. ``trip_id`` hashes vendor, both times and
    both zones; the flag defaults to 'Unknown'; times become UTC instants with
    the same wall-clock value; ``ingestion_ts`` is the delivery time unless a
    load time is given. ``with_delivery`` adds the delivery's key, and ``keep``
    names raw columns to pass on. A narrow, shuffle-free projection.
    """
    stamp = F.col("delivered_at") if ingestion_ts is None else ingestion_ts
    kept = raw.where(valid_times())
    out = []
    for field in BRONZE_TRIPS.fields:
        name = field.name
        if name == "trip_id":
            expr = tf.trip_id(
                F.col("VendorID"), F.col(PICKUP), F.col(DROPOFF),
                F.col("PULocationID"), F.col("DOLocationID"),
            )
        elif name == "ingestion_ts":
            expr = stamp.cast("timestamp")
        elif name in TIME_COLUMNS:
            expr = F.col(name).cast("timestamp")
        elif name == "store_and_fwd_flag":
            expr = tf.default_flag(F.col(name))
        else:
            assert name in TRIP_COLUMNS
            expr = F.col(name).cast(field.dataType)
        out.append(expr.alias(name))
    return kept.select(*out, *([delivery_key()] if with_delivery else []), *keep)
