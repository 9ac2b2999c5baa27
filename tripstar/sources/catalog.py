"""The warehouse's namespaces and tables in the Spark catalog.

Three namespaces (bronze, silver, gold) hold eight Parquet tables, plus the
silver quarantine of rejected trips. Names carry a configurable prefix, so
several warehouses can live in one catalog. Tables are created if absent and
replaced only on explicit request, so rerunning setup never erases data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from .. import schemas
from ..session import configure


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: StructType
    comment: str
    partition_by: str | None = None
    defaults: dict = field(default_factory=dict)
    # The partition of each row, if it follows from the row and a key never changes it.
    partition_from: str | None = None
    # A column with every earlier value of ``ingestion_date`` of a key.
    earlier_dates: str | None = None
    # Stored columns that readers of the table do not see.
    hidden: tuple[str, ...] = ()


LAYERS = {
    "bronze": "Raw trip and zone rows as delivered, typed and stamped with their load time",
    "silver": "Cleaned, decoded and de-duplicated trips and trimmed zone versions",
    "gold": "Star schema for reporting: date, location and payment dimensions and the trip fact",
}

_QUARANTINE = StructType(
    list(schemas.BRONZE_TRIPS.fields)
    + [schemas._struct("reason string").fields[0]]
)

TABLES = {
    "bronze_trips": TableSpec("bronze", "green_tripdata", schemas.DELIVERED_TRIPS,
                              "Trip rows appended per delivery", partition_by=schemas.DELIVERY_KEY,
                              hidden=(schemas.DELIVERY_KEY,)),
    "bronze_zones": TableSpec("bronze", "taxi_zone_lookup", schemas.BRONZE_ZONES,
                              "Zone reference rows as delivered",
                              defaults={"ingestion_ts": "current_timestamp()"}),
    "silver_trips": TableSpec("silver", "green_tripdata", schemas.STORED_SILVER_TRIPS,
                              "One row per trip_id, newest version", partition_by=schemas.PICKUP_MONTH,
                              partition_from="trunc(pickup_datetime, 'month')",
                              earlier_dates=schemas.EARLIER_DATES,
                              hidden=(schemas.EARLIER_DATES, schemas.PICKUP_MONTH)),
    "silver_zones": TableSpec("silver", "taxi_zone_lookup", schemas.SILVER_ZONES,
                              "Trimmed zone versions"),
    "quarantine": TableSpec("silver", "quarantined_trips", _QUARANTINE,
                            "Bronze trips rejected by the billable filter, with the reason"),
    "dim_locations": TableSpec("gold", "dim_locations", schemas.DIM_LOCATIONS,
                               "One row per zone id with its newest name"),
    "dim_payments": TableSpec("gold", "dim_payments", schemas.DIM_PAYMENTS,
                              "One row per payment label"),
    "dim_date": TableSpec("gold", "dim_date", schemas.DIM_DATE,
                          "One row per date seen in a trip"),
    "fact_trips": TableSpec("gold", "fact_trips", schemas.FACT_TRIPS,
                            "One row per trip with dimension keys", partition_by="ingestion_date"),
    "trip_mart": TableSpec("gold", "trip_mart", schemas.TRIP_MART,
                           "One readable row per trip with the names of its day",
                           partition_by="pickup_month"),
    "hourly_pickups": TableSpec("gold", "hourly_pickups", schemas.HOURLY_PICKUPS,
                                "Live bronze trip counts per pickup hour and zone",
                                partition_by="window_month",
                                partition_from="trunc(window_start, 'month')"),
}
GOLD_TABLES = ["dim_locations", "dim_payments", "dim_date", "fact_trips"]


@dataclass
class Warehouse:
    """A warehouse rooted at ``location`` (a shared, durable folder)."""

    spark: SparkSession
    location: str
    prefix: str = "taxi"
    # Re-list table files on every read. Needed when another session writes
    # the tables (streaming micro-batches run in their own session); within
    # one session Spark already refreshes a table after writing it.
    refresh_reads: bool = False

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, key: str) -> str:
        spec = TABLES[key]
        return f"{self.namespace(spec.layer)}.{spec.name}"

    @property
    def staging(self) -> str:
        return f"{self.location.rstrip('/')}/_staging"

    def create_layers(self) -> None:
        configure(self.spark)
        for layer, comment in LAYERS.items():
            path = f"{self.location.rstrip('/')}/{self.namespace(layer)}.db"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                f"COMMENT '{comment}' LOCATION '{path}'"
            )

    def create_tables(self, keys=None, replace: bool = False) -> None:
        """Create the tables if absent; with ``replace`` drop them first."""
        for key in keys or TABLES:
            spec = TABLES[key]
            name = self.table(key)
            if replace:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            cols = []
            for f in spec.schema.fields:
                default = spec.defaults.get(f.name)
                cols.append(
                    f"`{f.name}` {f.dataType.simpleString()}"
                    + (f" DEFAULT {default}" if default else "")
                )
            partition = f" PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet"
                f"{partition} COMMENT '{spec.comment}'"
            )

    def setup(self) -> "Warehouse":
        self.create_layers()
        self.create_tables()
        return self

    def read(self, key: str, with_hidden: bool = False):
        """The table's current contents (see ``refresh_reads``)."""
        name = self.table(key)
        if self.refresh_reads:
            self.spark.catalog.refreshTable(name)
        table = self.spark.table(name)
        return table if with_hidden else table.drop(*TABLES[key].hidden)

    def partitions(self, key: str) -> list[str]:
        """Partition values of a table in order, from the catalog alone."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table(key)}").collect()
        return sorted(r[0].split("=", 1)[1] for r in rows)

    def deliveries(self) -> set[str]:
        """Keys of the trip deliveries in bronze."""
        return set(self.partitions("bronze_trips"))

    def path(self, key: str) -> str:
        """Storage folder of a table (a streaming source reads new files there)."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(key)}").collect()
        for row in rows:
            if row.col_name == "Location":
                return row.data_type
        raise KeyError(f"no location for {key}")
