"""Writing warehouse tables: appends, and upserts on plain Parquet.

Parquet tables have no MERGE, and a table cannot be overwritten while it is
being read. An upsert therefore runs in two steps, with a durable hand-off
between them:

1. **Stage.** Find the partitions affected by the source (those holding a
   source key and those receiving a source row; where a key never changes its
   partition they are the same, and no key is searched), compute their merged
   contents, write them to a staging folder under the warehouse, then write a
   small manifest. The manifest is the commit point.
2. **Replace.** Move the staged folders to where the affected partitions were,
   so that no row is written twice, drop affected partitions that are now empty
   (an update can move a trip to another ``ingestion_date``), then write an
   ``applied`` marker. Tables without partitions are overwritten.

If a run stops after staging, or partway through replacing, :func:`recover`
replays the pending replacement on restart; replaying is idempotent, and a
delivery is never merged twice because staging is only replayed, never
recomputed. One writer per table is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.incremental import keep_earlier_dates, merge_rows
from ..session import conf
from .catalog import TABLES, Warehouse


class LoadInterrupted(RuntimeError):
    """Raised by a halt hook to stop a load at a chosen point (recovery drills)."""


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name.

    Fails when the table is missing. The write is one job, so a batch lands
    whole or not at all.
    """
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table)


def put_partitions(df: DataFrame, table: str) -> None:
    """Write whole partitions, replacing what a stopped write of them may have left."""
    with conf(df.sparkSession, spark__sql__sources__partitionOverwriteMode="dynamic"):
        df.select(*df.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)


def write_unpublished(df: DataFrame, wh: Warehouse, key_name: str) -> None:
    """Write whole partitions into a table's folder, replacing what a stopped write of them may have left.

    New partitions can't be read from the table before they are published.
    """
    rows = df.select(*df.sparkSession.table(wh.table(key_name)).columns)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(TABLES[key_name].partition_by).parquet(wh.path(key_name))


def read_unpublished(wh: Warehouse, key_name: str, value: str) -> DataFrame:
    """Rows of a partition that :func:`write_unpublished` wrote, without the partition's column."""
    table = wh.spark.table(wh.table(key_name)).drop(TABLES[key_name].partition_by)
    path = f"{wh.path(key_name)}/{TABLES[key_name].partition_by}={value}"
    return wh.spark.read.schema(table.schema).parquet(path) if _exists(wh.spark, path) else table.limit(0)


def publish_partitions(wh: Warehouse, key_name: str, values: Sequence[str]) -> None:
    """Let readers of a table see partitions that :func:`write_unpublished` wrote; no row moves."""
    column = TABLES[key_name].partition_by
    if values:
        parts = " ".join(f"PARTITION ({column} = '{value}')" for value in values)
        wh.spark.sql(f"ALTER TABLE {wh.table(key_name)} ADD IF NOT EXISTS {parts}")


def open_replay(wh: Warehouse, delivery: str, stamp: int) -> None:
    """Note that the loads after bronze must read again from ``stamp`` on."""
    _write_text(wh.spark, f"{wh.staging}/late/{delivery}/since", f"{delivery} {stamp}")


def close_replay(wh: Warehouse, delivery: str) -> None:
    _write_text(wh.spark, f"{wh.staging}/late/{delivery}/done", delivery)


def open_replays(wh: Warehouse) -> dict[str, int]:
    """Late deliveries whose later loads have not ended, with their stamps."""
    noted = dict(text.split(" ") for text in _read_texts(wh.spark, f"{wh.staging}/late/*/since"))
    done = set(_read_texts(wh.spark, f"{wh.staging}/late/*/done"))
    return {delivery: int(stamp) for delivery, stamp in noted.items() if delivery not in done}


@dataclass
class PendingReplacement:
    table: str
    path: str
    partition_by: str | None
    affected: list[str]
    created: float
    sort_by: list[str]
    split_bytes: int | None = None
    # The table's folder, and the partitions that get rows.
    folder: str | None = None
    filled: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "PendingReplacement":
        return PendingReplacement(**json.loads(text))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the cluster file system (no Spark job)."""
    fs, hadoop_path = _fs(spark, path)
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_texts(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _fs(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    texts = []
    for status in statuses or []:
        stream = fs.open(status.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            texts.append("\n".join(lines))
        finally:
            stream.close()
    return texts


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (staging of the current run)."""
    fs, hadoop_path = _fs(spark, path)
    fs.delete(hadoop_path, True)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path)


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Partition values in the names of the folders that match a pattern."""
    fs, hadoop_path = _fs(spark, pattern)
    return sorted(status.getPath().getName().split("=", 1)[1] for status in fs.globStatus(hadoop_path) or [])


def stage_upsert(
    wh: Warehouse,
    key_name: str,
    source: DataFrame,
    key: str,
    sort_by: Sequence[str] = (),
    skip_unchanged: bool = False,
    held_in: Sequence[str] | None = None,
    keys: DataFrame | None = None,
    affected: Sequence[str] | None = None,
) -> PendingReplacement | None:
    """Stage an upsert of ``source`` into warehouse table ``key_name`` on ``key``.

    Rejects a source holding a key twice. Returns ``None`` when the source is
    empty. Only affected partitions are read and rewritten, so a delivery
    costs the size of the partitions it touches, not of the table. One job
    checks the keys and finds the receiving partitions, one searches others that
    may hold a key (if there are any), and one writes staging.

    ``held_in`` names the partitions that can hold a source key besides those
    that receive one; then keys are searched in these alone.

    If the ``affected`` partitions are known and the source's keys are checked
    already (see :func:`affected_partitions`), the
    source is computed once, as it is staged. ``keys`` then holds its keys where
    they are cheaper to read.

    With ``skip_unchanged`` the source rows identical to the row they would
    replace are dropped first (one more job), so partitions whose rows would
    only be rewritten unchanged are left alone.
    """
    spark = wh.spark
    spec = TABLES[key_name]
    table = wh.table(key_name)
    target = spark.table(table)
    part = spec.partition_by

    if spec.partition_from:
        source = source.withColumn(part, F.expr(spec.partition_from))
    if spec.earlier_dates:
        source = source.withColumn(spec.earlier_dates, F.array().cast("array<date>"))
    source = source.select(*target.columns)
    if affected is not None:
        return _stage_merge(wh, key_name, source, keys, key, sorted(affected), sort_by) if affected else None
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        held = affected = affected_partitions(wh, key_name, source, key, held_in)
        if held is None:
            return None
        if part and held and skip_unchanged:
            narrowed = _drop_unchanged(
                source, target.where(F.col(part).cast("string").isin(held)), key, part, spec.hidden
            )
            if narrowed is None:
                return None
            source.unpersist()
            source, affected = narrowed
        return _stage_merge(wh, key_name, source, None, key, affected, sort_by)
    finally:
        source.unpersist()


def affected_partitions(
    wh: Warehouse, key_name: str, keys: DataFrame, key: str, held_in: Sequence[str] | None = None, earlier: str | None = None,
    unique: bool = False,
) -> list[str] | None:
    """Partitions that an upsert of rows with these keys reads and rewrites; ``None`` without rows.

    ``keys`` has the key and the partition of each row; a repeated key is
    rejected. Its column ``earlier``, if named, lists further partitions that can
    hold the key; ``held_in`` is as in :func:`stage_upsert`. Keys that are
    ``unique`` where they are stored need no check, so no key is shuffled.
    """
    spec, table = TABLES[key_name], wh.table(key_name)
    part = spec.partition_by
    # One pass over the keys: their partitions, and the most rows that a key has.
    of_key = keys.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(part) if part else F.lit(None)).cast("string").alias("value"),
        (F.min(earlier) if earlier else F.array()).cast("array<string>").alias("earlier"),
    )
    if unique:
        of_key = keys.select(F.lit(1).alias("n"), F.col(part).cast("string").alias("value"), F.col(earlier).cast("array<string>").alias("earlier"))
    found = of_key.groupBy("value").agg(F.max("n").alias("n"), F.collect_set("earlier").alias("earlier")).collect()
    if not found:
        return None
    if any(r.n > 1 for r in found):
        raise DuplicateKeyError(f"merge source for {table} holds a {key} more than once")
    if earlier:
        held_in = {value for r in found for values in r.earlier for value in values}
    receiving = {r.value for r in found if r.value is not None}
    if part and not spec.partition_from:
        receiving |= _holding(wh.spark.table(table), keys.select(key), key, part, receiving, held_in)
    return sorted(receiving)


def _stage_merge(
    wh: Warehouse, key_name: str, source: DataFrame, keys: DataFrame, key: str, affected: list[str], sort_by: Sequence[str]
) -> PendingReplacement:
    """Stage the affected partitions (or the whole table) with the source merged in."""
    spec = TABLES[key_name]
    part, order = spec.partition_by, list(sort_by or [key])
    existing = wh.spark.table(wh.table(key_name))
    if part:
        existing = existing.where(F.col(part).cast("string").isin(affected))
    if part and not set(affected) & set(wh.partitions(key_name)):
        merged = source
    else:
        if spec.earlier_dates:
            source = keep_earlier_dates(existing, source, key, spec.earlier_dates)
        merged = merge_rows(existing, source, key, keys)
    if part:
        merged = merged.hint("rebalance", part)
    merged = merged.sortWithinPartitions(*([part] if part else []), *order)
    return stage_partitions(wh, key_name, merged, affected, order)


def _holding(
    target: DataFrame, keys: DataFrame, key: str, part: str, receiving: set[str], held_in: Sequence[str] | None
) -> set[str]:
    """Partitions besides the ``receiving`` ones that hold one of the keys; only ``held_in`` are searched, if given."""
    value = F.col(part).cast("string")
    if held_in is None:
        searched = target.where(~value.isin(sorted(receiving)))
    elif set(held_in) <= receiving:
        return set()
    else:
        searched = target.where(value.isin(sorted(set(held_in) - receiving)))
    found = searched.select(key, value.alias("value")).join(keys, key, "left_semi").select("value").distinct()
    return {r.value for r in found.collect() if r.value is not None}


def stage_partitions(
    wh: Warehouse,
    key_name: str,
    rows: DataFrame,
    affected: Sequence[str],
    sort_by: Sequence[str],
    split_bytes: int | None = None,
) -> PendingReplacement:
    """Write the new contents of whole partitions to staging, then their manifest.

    Partitions that are ``affected`` but get no rows are dropped. Where staged files
    are copied, those below ``split_bytes`` are copied whole, so that the table gets
    no smaller ones.
    """
    pending = write_staged(wh, key_name, rows, affected, sort_by, split_bytes)
    commit_staged(wh, pending)
    return pending


def write_staged(
    wh: Warehouse,
    key_name: str,
    rows: DataFrame,
    affected: Sequence[str],
    sort_by: Sequence[str],
    split_bytes: int | None = None,
) -> PendingReplacement:
    """Write new contents to staging that count for nothing until :func:`commit_staged`."""
    spec = TABLES[key_name]
    run = f"{wh.staging}/{spec.layer}_{spec.name}/{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    writer = rows.write.mode("overwrite")
    if spec.partition_by:
        writer = writer.partitionBy(spec.partition_by)
    writer.parquet(f"{run}/data")
    return PendingReplacement(
        table=wh.table(key_name), path=run, partition_by=spec.partition_by, affected=list(affected),
        created=time.time(), sort_by=list(sort_by), split_bytes=split_bytes, folder=wh.path(key_name),
        filled=_folders(wh.spark, f"{run}/data/{spec.partition_by}=*") if spec.partition_by else [],
    )


def commit_staged(wh: Warehouse, pending: PendingReplacement) -> None:
    """Write the manifest: from now on a restart finishes this replacement."""
    _write_text(wh.spark, f"{pending.path}/manifest", pending.to_json())


def replace_partitions(wh: Warehouse, pending: PendingReplacement, halt: Callable[[str], None] | None = None) -> None:
    """Apply a replacement that this run staged, and remove what is left of its staged rows."""
    apply_replacement(wh.spark, pending, halt)
    remove_tree(wh.spark, f"{pending.path}/data")


def _drop_unchanged(source: DataFrame, current: DataFrame, key: str, part: str, hidden: Sequence[str]):
    """Source rows that differ from the target's current row, and the partitions they touch.

    A source row equal in every column to the target row it would replace
    (NULLs and NaNs comparing equal) changes nothing, so it is not rewritten;
    re-read rows at an inclusive mark then cost no writes. Returns ``None``
    when nothing changes.
    """
    same = None
    for c in (c for c in current.columns if c not in hidden):
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
        same = eq if same is None else same & eq
    changed = (
        source.alias("s").join(current.alias("t"), same, "left_anti")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    holding = current.select(key, part).join(changed.select(key), key, "left_semi").select(part)
    probes = changed.select(F.lit(None).cast("string").alias("value")).limit(1).select(
        F.lit("rows").alias("kind"), "value"
    ).unionByName(
        holding.union(changed.select(part)).distinct().select(
            F.lit("partition").alias("kind"), F.col(part).cast("string").alias("value")
        )
    )
    found = probes.collect()
    if not any(r.kind == "rows" for r in found):
        changed.unpersist()
        return None
    return changed, sorted({r.value for r in found if r.kind == "partition" and r.value is not None})


def _partition(column: str, value: str) -> str:
    literal = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"DATE'{value}'"
    return f"PARTITION ({column} = {literal})"


def _drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence[str]) -> None:
    if values:
        parts = ", ".join(_partition(column, value) for value in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


def _move_partitions(spark: SparkSession, pending: PendingReplacement) -> None:
    """Put staged folders in place of the partitions' own; those moved by a stopped run stay."""
    column, data = pending.partition_by, f"{pending.path}/data"
    _drop_partitions(spark, pending.table, column, _folders(spark, f"{data}/{column}=*"))
    for value in _folders(spark, f"{data}/{column}=*"):
        fs, target = _fs(spark, f"{pending.folder}/{column}={value}")
        if fs.exists(target) or not fs.rename(_fs(spark, f"{data}/{column}={value}")[1], target):
            raise FileExistsError(f"can't move staged rows to {target}")
    if pending.filled:
        parts = " ".join(_partition(column, value) for value in pending.filled)
        spark.sql(f"ALTER TABLE {pending.table} ADD IF NOT EXISTS {parts}")


def apply_replacement(
    spark: SparkSession,
    pending: PendingReplacement,
    halt: Callable[[str], None] | None = None,
) -> None:
    """Replace the affected partitions (or the whole table) from staging. Idempotent."""
    if _exists(spark, f"{pending.path}/applied"):
        return
    if pending.partition_by:
        _move_partitions(spark, pending)
        if halt:
            halt("replacing")
        emptied = [value for value in pending.affected if value not in pending.filled]
        _drop_partitions(spark, pending.table, pending.partition_by, emptied)
    else:
        target = spark.table(pending.table)
        settings = {"spark__sql__files__maxPartitionBytes": str(pending.split_bytes)} if pending.split_bytes else {}
        with conf(spark, **settings):
            rows = spark.read.schema(target.schema).parquet(f"{pending.path}/data")
            rows.select(*target.columns).write.insertInto(pending.table, overwrite=True)
        if halt:
            halt("replacing")
    _write_text(spark, f"{pending.path}/applied", pending.path)
    spark.catalog.refreshTable(pending.table)


def upsert(
    wh: Warehouse,
    key_name: str,
    source: DataFrame,
    key: str,
    sort_by: Sequence[str] = (),
    halt: Callable[[str], None] | None = None,
    skip_unchanged: bool = False,
    held_in: Sequence[str] | None = None,
    keys: DataFrame | None = None,
    affected: Sequence[str] | None = None,
) -> bool:
    """Stage and apply an upsert (see :func:`stage_upsert`)."""
    pending = stage_upsert(wh, key_name, source, key, sort_by, skip_unchanged, held_in, keys, affected)
    if pending is None:
        return False
    if halt:
        halt("staged")
    replace_partitions(wh, pending, halt)
    return True


def pending_replacements(wh: Warehouse) -> list[PendingReplacement]:
    """Staged replacements whose manifest exists but that were never marked applied."""
    spark = wh.spark
    manifests = [PendingReplacement.from_json(t) for t in _read_texts(spark, f"{wh.staging}/*/*/manifest")]
    applied = set(_read_texts(spark, f"{wh.staging}/*/*/applied"))
    return sorted((m for m in manifests if m.path not in applied), key=lambda m: m.created)


def recover(wh: Warehouse) -> int:
    """Replay every pending replacement, oldest first; returns how many ran.

    Staging replayed here came from an earlier run and is left in place,
    marked applied, for the operator to inspect or remove.
    """
    pending = pending_replacements(wh)
    for p in pending:
        apply_replacement(wh.spark, p)
    return len(pending)
