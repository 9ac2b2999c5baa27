"""The seven warehouse loads, each reading only what lies past its own mark.

=====================  ==========================================  ===========
load                   reads                                       writes
=====================  ==========================================  ===========
load_bronze_trips      one delivery of raw trip rows               append
load_bronze_zones      zone reference rows                         append
load_silver_trips      bronze rows at or after silver's mark       upsert
load_silver_zones      bronze zones strictly after silver's mark   append
load_dim_locations     silver zones strictly after the dim's mark  upsert
load_dim_payments      silver rows of the latest silver load       insert new
load_dim_date          silver rows of the latest silver load       insert new
load_fact_trips        silver rows at or after the fact's mark     upsert
=====================  ==========================================  ===========

The inclusive marks re-read the last delivery, which is harmless for upserts;
the strict marks protect appends from duplicates. Every load is idempotent, so
rerunning with no new input changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import bronze as bronze_ops
from ..operators import gold as gold_ops
from ..operators import quality, reports, versions
from ..operators import silver as silver_ops
from ..operators.incremental import high_water_mark, mark_literal, merge_rows, since
from ..schemas import EARLIER_DATES, PICKUP_MONTH, TRIP_MART
from ..sources import raw
from ..sources.catalog import Warehouse
from ..sources.tables import (
    PendingReplacement,
    affected_partitions,
    append,
    commit_staged,
    publish_partitions,
    put_partitions,
    read_unpublished,
    replace_partitions,
    stage_partitions,
    upsert,
    write_staged,
    write_unpublished,
)

Halt = Callable[[str], None]
# How rows are sorted within each file of silver and of the fact.
SILVER_ORDER = ["ingestion_ts", "trip_id"]
FACT_ORDER = ["pickup_location_key", "dropoff_location_key", "trip_key"]


def load_bronze_trips(wh: Warehouse, raw_rows: DataFrame, ingestion_ts: Column | None = None) -> None:
    """Append one delivery of canonical raw trip rows to bronze.

    Rows with a missing or reversed time are dropped; ``ingestion_ts`` is the
    delivery time unless a load time is given. Loading a file twice appends it
    twice. No shuffle: scan, project, filter and write in one stage.
    """
    append(bronze_ops.to_bronze(raw_rows, ingestion_ts, with_delivery=True), wh.table("bronze_trips"))


def load_trip_files(wh: Warehouse, pattern: str, load_time: dt.datetime | None = None) -> None:
    """Append all trip files that match a pattern to bronze, in one job: all of them or none.

    Their columns and types may differ from file to file. Every row is stamped
    with ``load_time`` (else the current time).
    """
    stamp = F.lit(load_time or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    rows = raw.trip_files(wh.spark, pattern)
    for column, value in {"source_file": F.col(raw.FILE_NAME), "delivered_at": stamp}.items():
        if column not in rows.columns:
            rows = rows.withColumn(column, value)
    load_bronze_trips(wh, rows, stamp)


def put_bronze_trips(wh: Warehouse, raw_rows: DataFrame) -> None:
    """Load whole deliveries into bronze so that a repeated attempt never doubles their rows."""
    put_partitions(bronze_ops.to_bronze(raw_rows, with_delivery=True), wh.table("bronze_trips"))


def prepare_bronze_trips(wh: Warehouse, raw_rows: DataFrame) -> None:
    """Write the bronze rows of whole deliveries in one pass, for :func:`publish_bronze_trips`.

    Repeating a stopped attempt never doubles rows. The deliveries must be new to bronze.
    """
    write_unpublished(bronze_ops.to_bronze(raw_rows, with_delivery=True), wh, "bronze_trips")


def publish_bronze_trips(wh: Warehouse, keys: Sequence[str]) -> None:
    """Load prepared deliveries into bronze by their keys."""
    publish_partitions(wh, "bronze_trips", keys)


def load_bronze_zones(wh: Warehouse, zones: DataFrame, load_time: dt.datetime | None = None) -> None:
    """Insert zone reference rows unchanged; a missing stamp becomes the insert time.

    Without ``load_time`` the current time is used, as the table's column
    default does for rows inserted through SQL.
    """
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    append(zones.withColumn("ingestion_ts", F.coalesce(F.col("ingestion_ts"), stamp)), wh.table("bronze_zones"))


def _from_mark(mark: int, replay_from: int | None) -> int:
    return mark if replay_from is None else min(mark, replay_from)


@dataclass(frozen=True)
class SilverAhead:
    """What the next silver load will write, computed before its delivery is in bronze."""

    mark: int
    pending: PendingReplacement | None


def compute_silver_ahead(wh: Warehouse, key: str) -> SilverAhead:
    """Compute the silver load of a prepared delivery that comes next, and change no table.

    Silver must already hold all deliveries before it, and stay as it is until the load.
    """
    mark = high_water_mark(wh.read("silver_trips"))
    rows = wh.read("bronze_trips").unionByName(read_unpublished(wh, "bronze_trips", key))
    merged = _merged_silver(wh, since(rows, mark, inclusive=True))
    return SilverAhead(mark, merged and write_staged(wh, "silver_trips", *merged, SILVER_ORDER))


def load_silver_trips(wh: Warehouse, halt: Halt | None = None, replay_from: int | None = None, ahead: SilverAhead | None = None) -> int:
    """Clean bronze rows at or after silver's mark, keep the newest per trip and upsert.

    After a delivery that landed late, ``replay_from`` is its stamp: all rows
    since then are read again, so a newer version of a trip still wins. What was
    computed ``ahead`` is only put in place. Returns the mark that the load read from, from which the rows this load wrote
    can be read back (see :func:`silver_batch`).
    """
    if ahead:
        if ahead.pending:
            commit_staged(wh, ahead.pending)
            _put_in_place(wh, ahead.pending, halt)
        return ahead.mark
    mark = _from_mark(high_water_mark(wh.read("silver_trips")), replay_from)
    put_silver_trips(wh, since(wh.read("bronze_trips"), mark, inclusive=True), halt)
    return mark


def put_silver_trips(wh: Warehouse, bronze_rows: DataFrame, halt: Halt | None = None) -> None:
    """Clean bronze rows and upsert the newest version of each trip into silver."""
    merged = _merged_silver(wh, bronze_rows)
    if merged:
        _replace(wh, "silver_trips", *merged, SILVER_ORDER, halt)


def _merged_silver(wh: Warehouse, bronze_rows: DataFrame) -> tuple[DataFrame, list[str]] | None:
    """The months of silver that get rows, with these merged in, and their names; ``None`` without rows."""
    clean = silver_ops.clean_trips(bronze_rows)
    found = clean.select(F.trunc("pickup_datetime", "month").cast("string")).distinct().collect()
    months = sorted(r[0] for r in found)
    if not months:
        return None
    stored = None
    if set(months) & set(wh.partitions("silver_trips")):
        stored = wh.read("silver_trips", with_hidden=True).where(F.col(PICKUP_MONTH).cast("string").isin(months))
    return silver_ops.merge_versions(stored, clean).sortWithinPartitions(PICKUP_MONTH, *SILVER_ORDER), months


def silver_batch(wh: Warehouse, mark: int, with_hidden: bool = False) -> DataFrame:
    """Silver rows at or after a mark; row groups of older versions are skipped."""
    return since(wh.read("silver_trips", with_hidden), mark, inclusive=True)


def load_quarantine(wh: Warehouse) -> None:
    """Append bronze rows the silver filter rejects, with the reason.

    Uses a strict mark: a delivery is read in one run, so rows stamped at the
    mark are already set aside.
    """
    quarantine = wh.read("quarantine")
    mark = high_water_mark(quarantine)
    rejected = quality.unbillable_trips(since(wh.read("bronze_trips"), mark, inclusive=False))
    append(rejected, wh.table("quarantine"))


def _upto(df: DataFrame, upto: int | None) -> DataFrame:
    return df if upto is None else df.where(F.col("ingestion_ts") <= mark_literal(upto))


def load_silver_zones(wh: Warehouse, upto: int | None = None) -> None:
    """Append bronze zone rows stamped after silver's mark, trimmed and distinct.

    ``upto`` (epoch micros) limits a run to one zone delivery at a time.
    """
    mark = high_water_mark(wh.read("silver_zones"))
    fresh = _upto(since(wh.read("bronze_zones"), mark, inclusive=False), upto)
    append(silver_ops.trim_zones(fresh), wh.table("silver_zones"))


def load_dim_locations(wh: Warehouse, upto: int | None = None) -> None:
    """Upsert the newest version of each zone stamped after the dimension's mark."""
    mark = high_water_mark(wh.read("dim_locations"))
    fresh = _upto(since(wh.read("silver_zones"), mark, inclusive=False), upto)
    upsert(wh, "dim_locations", gold_ops.location_rows(fresh), "location_id", sort_by=["location_id"])


def load_dim_payments(wh: Warehouse, trips: DataFrame) -> None:
    """Insert payment labels of ``trips`` that the dimension lacks."""
    new = gold_ops.payment_rows(trips).join(wh.read("dim_payments"), "payment_type", "left_anti")
    append(new, wh.table("dim_payments"))


def load_dim_date(wh: Warehouse, trips: DataFrame) -> None:
    """Insert calendar rows for dates of ``trips`` that the dimension lacks."""
    dates = gold_ops.trip_dates(trips).join(wh.read("dim_date").select("full_date"), "full_date", "left_anti")
    append(gold_ops.calendar_rows(dates), wh.table("dim_date"))


def load_fact_trips(
    wh: Warehouse, halt: Halt | None = None, replay_from: int | None = None, dimensions: Callable[[], None] | None = None
) -> None:
    """Resolve keys for silver rows at or after the fact's mark and upsert on trip_key.

    The fact is partitioned by ``ingestion_date`` and each partition is sorted
    by the two location keys. ``replay_from`` is as in :func:`load_silver_trips`.
    ``dimensions`` waits for loads of the dimensions that still run; it is called
    before they are read.
    """
    newest = wh.partitions("fact_trips")[-1:]
    mark = high_water_mark(wh.read("fact_trips").where(F.col("ingestion_date") >= F.lit(newest[0]).cast("date"))) if newest else 0
    put_facts(wh, silver_batch(wh, _from_mark(mark, replay_from), with_hidden=True), halt, dimensions)


def put_facts(wh: Warehouse, trips: DataFrame, halt: Halt | None = None, dimensions: Callable[[], None] | None = None) -> None:
    """Resolve the keys of stored silver trips and upsert them into the fact.

    Silver knows under which dates earlier versions of a trip came, so only
    those partitions are searched for rows to replace.
    """
    keys = trips.select(F.col("trip_id").alias("trip_key"), "ingestion_date", EARLIER_DATES)
    affected = affected_partitions(wh, "fact_trips", keys, "trip_key", earlier=EARLIER_DATES, unique=True)
    if dimensions:
        dimensions()
    if not affected:
        return
    facts = None
    if set(affected) & set(wh.partitions("fact_trips")):
        facts = wh.read("fact_trips").where(F.col("ingestion_date").cast("string").isin(affected))
    else:  # trips are shorter before their keys are resolved
        trips = trips.hint("rebalance", "ingestion_date")
    rows = gold_ops.fact_rows(
        trips, wh.read("dim_date"), wh.read("dim_locations"), wh.read("dim_payments")
    )
    if facts is not None:
        rows = merge_rows(facts, rows, "trip_key", keys).hint("rebalance", "ingestion_date")
    _replace(wh, "fact_trips", rows.sortWithinPartitions("ingestion_date", *FACT_ORDER), affected, FACT_ORDER, halt)


def _replace(wh: Warehouse, table: str, rows: DataFrame, partitions: Sequence[str], order: Sequence[str], halt: Halt | None) -> None:
    _put_in_place(wh, stage_partitions(wh, table, rows, partitions, order), halt)


def _put_in_place(wh: Warehouse, pending: PendingReplacement, halt: Halt | None) -> None:
    if halt:
        halt("staged")
    replace_partitions(wh, pending, halt)


def publish_trip_mart(wh: Warehouse, clean_trips: DataFrame, silver_zones: DataFrame) -> None:
    """Replace the trip mart by a row for each trip, its newest, month by month in storage."""
    trips = silver_ops.merge_versions(None, clean_trips)
    rows = versions.trip_mart(trips, reports.zone_name_history(silver_zones))
    rows.select(*wh.read("trip_mart").columns).write.insertInto(wh.table("trip_mart"), overwrite=True)


def read_trip_mart(wh: Warehouse) -> DataFrame:
    return wh.read("trip_mart").select(*TRIP_MART.fieldNames())
