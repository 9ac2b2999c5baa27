"""Session settings and shared storage locations."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock trip times are read and written as
# UTC, and timestamps are stored as INT64 micros so that Parquet row-group
# statistics can skip data on the incremental high-water-mark filters. Cached
# rows may be held in fewer partitions than a shuffle has, so that a small
# delivery doesn't run hundreds of empty tasks in every job that reads it.
# Shuffles start from many small partitions, which are joined up to a wanted size:
# the memory of a task then doesn't grow with the trips. Trip files take some twenty
# bytes a row, a fifteenth of what the row takes when it is sorted, so a task reads little of them.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the warehouse jobs depend on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextlib.contextmanager
def conf(spark: SparkSession, **settings: str):
    """Temporarily set SQL settings (dots written as double underscores)."""
    saved = {}
    for key, value in settings.items():
        name = key.replace("__", ".")
        saved[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in saved.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset (a
    local test session) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        root = tempfile.mkdtemp(prefix="tripstar-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/tripstar-{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
