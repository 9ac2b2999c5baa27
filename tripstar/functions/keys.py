"""Record ids and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_text(col: Column) -> Column:
    # A missing integer is spelled 'None' in the id text.
    return F.coalesce(col.cast("string"), F.lit("None"))


def _iso_text(ts: Column) -> Column:
    # yyyy-MM-ddTHH:mm:ss, with '.ffffff' only when microseconds are non-zero.
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def trip_id(vendor: Column, pickup: Column, dropoff: Column, pu: Column, do: Column) -> Column:
    """MD5 hex of vendor-pickup-dropoff-pickup zone-dropoff zone.

    Amounts are not part of the id, so a charge, its reversal and a later
    correction of the same ride share one id.
    """
    text = F.concat_ws(
        "-",
        _integer_text(vendor),
        _iso_text(pickup),
        _iso_text(dropoff),
        _integer_text(pu),
        _integer_text(do),
    )
    return F.md5(text)


def hash_key(text: Column) -> Column:
    """Deterministic 64-bit key of a text: the first 60 bits of its MD5.

    NULL gives NULL (``xxhash64`` would map NULL to a constant).
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
