"""Running the warehouse: deliveries in arrival order through all seven loads.

A run per delivery (a file and its landing time) loads bronze, then the zone deliveries stamped by then
(bronze, silver, location dimension), silver trips, the payment and date
dimensions, and the fact, each by its own high-water mark. Progress lives in
the tables themselves: a restart skips deliveries bronze already holds,
replays any staged replacement a stopped upsert left, and runs the
downstream loads once to catch up. Nothing is applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.bronze import delivery_key
from ..operators.incremental import high_water_mark, mark_literal
from ..session import configure, new_workspace
from ..sources import raw
from ..sources.catalog import GOLD_TABLES, Warehouse
from ..sources.tables import LoadInterrupted, close_replay, open_replay, open_replays, recover
from . import layers, loads
from .layers_sql import STAR_SQL


@dataclass(frozen=True)
class HaltAt:
    """Stop a run on purpose, to exercise recovery: at ``delivery`` (its
    ``delivered_at``), in the ``table`` upsert ('silver' or 'fact'), at
    ``point`` ('staged' or 'replacing')."""

    delivery: dt.datetime
    table: str
    point: str


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def delivery_times(raw_trips: DataFrame) -> list[int]:
    """Distinct delivery times in epoch microseconds, in arrival order.

    One value per delivered file; the list is as long as the number of
    deliveries, not of rows.
    """
    rows = raw_trips.select(F.unix_micros("delivered_at").alias("t")).distinct().collect()
    return sorted(r.t for r in rows if r.t is not None)


def deliveries(raw_trips: DataFrame) -> list[tuple[int, str, str | None]]:
    """(landing time in epoch microseconds, key, source_file) per delivery, in arrival order."""
    rows = raw_trips.select(F.unix_micros("delivered_at").alias("t"), delivery_key().alias("key"), "source_file").distinct()
    return sorted(((r.t, r.key, r.source_file) for r in rows.collect() if r.t is not None), key=lambda d: d[:2])


def _halt_for(halt: HaltAt | None, stamp: int, table: str):
    if halt is None or _micros(halt.delivery) != stamp or halt.table != table:
        return None

    def stop(point: str) -> None:
        if point == halt.point:
            raise LoadInterrupted(f"{table} load stopped at {point}")

    return stop


def zone_times(zones: DataFrame) -> list[int]:
    """Distinct zone delivery stamps in epoch microseconds (unstamped rows excluded)."""
    rows = zones.select(F.unix_micros("ingestion_ts").alias("t")).distinct().collect()
    return sorted(r.t for r in rows if r.t is not None)


def refresh_downstream(
    wh: Warehouse,
    zones: DataFrame | None,
    zone_stamps: list[int],
    cutoff: int,
    halt: HaltAt | None = None,
    stamp: int | None = None,
    catch_up: bool = False,
    quarantine: bool = False,
    replay_from: int | None = None,
    ahead: loads.SilverAhead | None = None,
    on_silver: Callable[[], None] | None = None,
) -> None:
    """Every load after bronze, for the deliveries bronze holds up to ``cutoff``.

    Zone deliveries stamped by ``cutoff`` and not yet in bronze are loaded
    first; the zone loads are skipped when no zone delivery is due, except
    when catching up after a restart. With ``quarantine`` the rows the
    silver filter rejects are also set aside. ``ahead`` is the silver load if it
    is computed already; ``on_silver`` is called once silver is complete.
    """
    zone_mark = high_water_mark(wh.read("bronze_zones")) if zones is not None else 0
    due = [z for z in zone_stamps if zone_mark < z <= cutoff]
    if due:
        ts = F.col("ingestion_ts")
        loads.load_bronze_zones(
            wh, zones.where((ts > mark_literal(zone_mark)) & (ts <= mark_literal(cutoff)))
        )
    if due or catch_up:
        loads.load_silver_zones(wh)
        loads.load_dim_locations(wh)
    silver_mark = loads.load_silver_trips(wh, halt=_halt_for(halt, stamp, "silver"), replay_from=replay_from, ahead=ahead)
    if on_silver:
        on_silver()
    if quarantine:
        loads.load_quarantine(wh)
    batch = loads.silver_batch(wh, silver_mark)
    # Neither dimension needs the other, and both must be complete before the fact reads them.
    with ThreadPoolExecutor(2) as pool:
        running = [pool.submit(load, wh, batch) for load in (loads.load_dim_payments, loads.load_dim_date)]
        loads.load_fact_trips(
            wh, halt=_halt_for(halt, stamp, "fact"), replay_from=replay_from,
            dimensions=lambda: [load.result() for load in running],
        )


def load_delivery(
    wh: Warehouse,
    delivery: tuple[int, str, str | None],
    zones: DataFrame | None,
    zone_stamps: list[int],
    halt: HaltAt | None = None,
    ahead: loads.SilverAhead | None = None,
    on_silver: Callable[[], None] | None = None,
) -> None:
    """Run every load for one prepared delivery that bronze lacks.

    One that landed after later-stamped ones is noted first, so that a restart
    knows from where silver and the fact must read again. ``ahead`` and
    ``on_silver`` are as in :func:`refresh_downstream`.
    """
    stamp, key, _ = delivery
    late = stamp < newest_stamp(wh.deliveries())
    if late:
        open_replay(wh, key, stamp)
    loads.publish_bronze_trips(wh, [key])
    refresh_downstream(
        wh, zones, zone_stamps, stamp, halt=halt, stamp=stamp, replay_from=stamp if late else None, ahead=ahead, on_silver=on_silver
    )
    if late:
        close_replay(wh, key)


def newest_stamp(keys: set[str]) -> int:
    """The latest landing time among delivery keys; 0 if there is none."""
    return max((int(key.rsplit("-", 1)[0]) for key in keys), default=0)


def catch_up(wh: Warehouse, zones: DataFrame | None, zone_stamps: list[int]) -> None:
    """After a restart: finish the later loads of whatever bronze holds."""
    recover(wh)
    replays = open_replays(wh)
    newest = newest_stamp(wh.deliveries())
    if newest:
        refresh_downstream(wh, zones, zone_stamps, newest, catch_up=True, replay_from=min(replays.values(), default=None))
    for key in replays.keys() & wh.deliveries():
        close_replay(wh, key)


def run_deliveries(
    wh: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame | None,
    halt: HaltAt | None = None,
) -> Warehouse:
    """Load every delivery not yet in bronze, in arrival order, through all layers.

    ``raw_trips`` are canonical raw rows with their delivery columns;
    ``zones`` are zone reference rows (unstamped ones are left for a later
    explicit zone load). A delivery is known by its file and landing time, so
    one that lands late, or shares its time with another, is loaded too.
    """
    wh.setup()
    zone_stamps = zone_times(zones) if zones is not None else []
    catch_up(wh, zones, zone_stamps)
    loaded = wh.deliveries()
    due = [delivery for delivery in deliveries(raw_trips) if delivery[1] not in loaded]
    if due:
        loads.prepare_bronze_trips(wh, raw_trips.where(delivery_key().isin([key for _, key, _ in due])))
    # The fact of a delivery doesn't need the next one's silver, nor that the fact, so both are computed side by side.
    newest = newest_stamp(loaded)
    following: Future | None = None
    with ThreadPoolExecutor(1) as pool:
        for delivery, upcoming in zip(due, [*due[1:], None]):
            ahead = following.result() if following else None
            following = None

            def start_next(upcoming=upcoming) -> None:
                nonlocal following
                if upcoming and upcoming[0] >= newest:
                    following = pool.submit(loads.compute_silver_ahead, wh, upcoming[1])

            load_delivery(wh, delivery, zones, zone_stamps, halt, ahead, start_next)
    return wh


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a fresh folder under the session's shared root."""
    configure(spark)
    location = new_workspace(spark, label)
    prefix = "taxi_" + location.rsplit("-", 1)[-1]
    return Warehouse(spark, location, prefix).setup()


def build(spark: SparkSession, data_dir: str, label: str = "build") -> Warehouse:
    """A warehouse loaded from every delivery in ``data_dir``."""
    wh = new_warehouse(spark, label)
    return run_deliveries(wh, raw.all_trips(spark, data_dir), raw.zone_rows(spark, data_dir))


_BUILT: dict[tuple[str, str], Warehouse] = {}


def shared_build(spark: SparkSession, data_dir: str) -> Warehouse:
    """One build per application and input folder, for jobs that only read it.

    A later call loads the deliveries that have arrived since.

    Jobs that change a warehouse (reruns, restarts, rebuilds) make their own.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    wh = _BUILT.get(key)
    if wh is None or not spark.catalog.tableExists(wh.table("fact_trips")):
        _BUILT[key] = build(spark, data_dir)
        return _BUILT[key]
    return run_deliveries(wh, raw.all_trips(spark, data_dir), raw.zone_rows(spark, data_dir))


def rebuild_gold(wh: Warehouse) -> None:
    """Replace the four gold tables and reload them from all of silver."""
    wh.create_tables(GOLD_TABLES, replace=True)
    loads.load_dim_locations(wh)
    silver = wh.read("silver_trips")
    loads.load_dim_payments(wh, silver)
    loads.load_dim_date(wh, silver)
    loads.load_fact_trips(wh)


def initial_load(spark: SparkSession, data_dir: str, label: str, last: str = "fact_trips") -> Warehouse:
    """A first, full load: all deliveries in one batch per layer, up to the table ``last``.

    On empty tables one run of each load gives the same tables as loading
    deliveries one by one, because every load keeps the newest version.
    """
    wh = new_warehouse(spark, label)
    configure(spark)
    loads.load_bronze_trips(wh, raw.all_trips(spark, data_dir))
    loads.load_silver_trips(wh)
    silver = wh.read("silver_trips")
    if last in ("dim_payments", "fact_trips"):
        loads.load_dim_payments(wh, silver)
    if last in ("dim_date", "fact_trips"):
        loads.load_dim_date(wh, silver)
    if last == "fact_trips":
        loads.load_bronze_zones(wh, raw.zone_rows(spark, data_dir), layers.ZONE_LOAD_TIME)
        loads.load_silver_zones(wh)
        loads.load_dim_locations(wh)
        loads.load_fact_trips(wh)
    return wh


# Jobs of (spark, data_dir) -------------------------------------------------


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all loads per delivery in arrival order; returns the trip fact."""
    return shared_build(spark, data_dir).read("fact_trips")


def rerun_without_new_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then run every load again with no new delivery; returns the fact."""
    wh = build(spark, data_dir, "rerun")
    run_deliveries(wh, raw.all_trips(spark, data_dir), raw.zone_rows(spark, data_dir))
    return wh.read("fact_trips")


def resume_after_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the build twice mid-upsert, restart it each time; returns the fact.

    The silver upsert of one delivery stops after staging, and the fact
    upsert of a later delivery stops after overwriting partitions but before
    dropping the emptied ones. Each restart replays the staged replacement
    and carries on with the remaining deliveries.
    """
    trips = raw.all_trips(spark, data_dir)
    zones = raw.zone_rows(spark, data_dir)
    wh = new_warehouse(spark, "resume")
    times = delivery_times(trips)
    stops = [
        HaltAt(_from_micros(times[len(times) // 3]), "silver", "staged"),
        HaltAt(_from_micros(times[(2 * len(times)) // 3]), "fact", "replacing"),
    ]
    for stop in stops:
        try:
            run_deliveries(wh, trips, zones, halt=stop)
        except LoadInterrupted:
            pass
    run_deliveries(wh, trips, zones)
    return wh.read("fact_trips")


def _from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def rebuild_gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, complete silver zones with unstamped rows, then rebuild gold; returns the fact."""
    wh = build(spark, data_dir, "rebuild")
    zones = raw.zone_rows(spark, data_dir).where(F.col("ingestion_ts").isNull())
    loads.load_bronze_zones(wh, zones, layers.ZONE_LOAD_TIME)
    loads.load_silver_zones(wh)
    rebuild_gold(wh)
    return wh.read("fact_trips")


def dq_fact_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a build: per fact key column, NULL keys and keys missing from their dimension."""
    wh = shared_build(spark, data_dir)
    return quality.fact_key_coverage(
        wh.read("fact_trips"), wh.read("dim_date"), wh.read("dim_locations"), wh.read("dim_payments")
    )


def dq_silver_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a build: keys held more than once by silver trips or a gold table."""
    wh = shared_build(spark, data_dir)
    return quality.key_duplicates({
        "silver.green_tripdata": (wh.read("silver_trips"), "trip_id"),
        "gold.fact_trips": (wh.read("fact_trips"), "trip_key"),
        "gold.dim_locations": (wh.read("dim_locations"), "location_id"),
        "gold.dim_payments": (wh.read("dim_payments"), "payment_type"),
        "gold.dim_date": (wh.read("dim_date"), "full_date"),
    })


# DuckDB statements of the expected results --------------------------------

# The fact a delivery-by-delivery build leaves: the one-pass fact, except that
# a trip's location key is NULL when its zone had no stamped zone row by the
# delivery after the one that brought the trip's final version (the fact's
# inclusive mark reads each trip again in that next run).
BUILD_WAREHOUSE_SQL = STAR_SQL + """
, delivery_runs AS (
  SELECT t, coalesce(lead(t) OVER (ORDER BY t), t) AS t_next
  FROM (SELECT DISTINCT delivered_at AS t FROM raw_trips) d
), zone_known AS (
  SELECT LocationID AS location_id, min(ingestion_ts) AS first_ts
  FROM zone_lookup WHERE LocationID IS NOT NULL AND ingestion_ts IS NOT NULL GROUP BY 1
)
SELECT f.trip_key, f.pickup_date_key, f.dropoff_date_key,
       CASE WHEN zp.first_ts <= r.t_next THEN f.pickup_location_key END AS pickup_location_key,
       CASE WHEN zd.first_ts <= r.t_next THEN f.dropoff_location_key END AS dropoff_location_key,
       f.payment_type_key, f.passenger_count, f.trip_distance, f.fare_amount, f.extra, f.mta_tax,
       f.tip_amount, f.tolls_amount, f.improvement_surcharge, f.congestion_surcharge,
       f.total_amount, f.trip_duration_seconds, f.ingestion_ts, f.ingestion_date
FROM fact f
JOIN silver s ON s.trip_id = f.trip_key
JOIN delivery_runs r ON r.t = s.ingestion_ts
LEFT JOIN zone_known zp ON zp.location_id = s.pickup_location_id
LEFT JOIN zone_known zd ON zd.location_id = s.dropoff_location_id"""

RERUN_WITHOUT_NEW_INPUT_SQL = BUILD_WAREHOUSE_SQL
RESUME_AFTER_INTERRUPTED_LOAD_SQL = BUILD_WAREHOUSE_SQL
REBUILD_GOLD_FROM_SILVER_SQL = STAR_SQL + "\nSELECT * FROM fact"

DQ_FACT_KEY_COVERAGE_SQL = "WITH built AS (" + BUILD_WAREHOUSE_SQL.replace(
    "\n", "\n  "
) + """
)
SELECT key_column, count(*) AS total_rows, count(*) FILTER (WHERE key IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS orphan_rows
FROM (
  SELECT 'pickup_date_key' AS key_column, CAST(pickup_date_key AS VARCHAR) AS key FROM built
  UNION ALL SELECT 'dropoff_date_key', CAST(dropoff_date_key AS VARCHAR) FROM built
  UNION ALL SELECT 'pickup_location_key', pickup_location_key FROM built
  UNION ALL SELECT 'dropoff_location_key', dropoff_location_key FROM built
  UNION ALL SELECT 'payment_type_key', CAST(payment_type_key AS VARCHAR) FROM built
) k GROUP BY 1"""

DQ_SILVER_DUPLICATE_KEYS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS key_value,
       CAST(NULL AS BIGINT) AS occurrences
WHERE false"""


def fact_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a build: rows, files and bytes per fact ingestion_date partition."""
    return quality.partition_health(shared_build(spark, data_dir).read("fact_trips"), "ingestion_date")
