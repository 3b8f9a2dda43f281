"""Session settings and the shared folder that jobs write their layers to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session option naming the shared folder under which jobs keep their layers.
LAKE_OPTION = "spark.ledgerrisk.lake"

# Numeric rows shrink about tenfold in files and shuffles, so tasks of Spark's default sizes take much memory.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def build_session(master: str = "local[*]", app: str = "ledgerrisk", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Event dates and hours are defined in UTC, whatever zone the caller's session uses."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def lake_dir(spark: SparkSession) -> str:
    """Root folder for written layers.

    Uses the session option ``spark.ledgerrisk.lake`` if set, else a
    ``ledgerrisk`` folder under ``spark.checkpoint.dir`` (the cluster's shared
    folder).  Only a local session with neither set gets a fresh scratch
    folder of its own, which is then recorded in the session.
    """
    root = spark.conf.get(LAKE_OPTION, None)
    if root:
        return root
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        root = checkpoint.rstrip("/") + "/ledgerrisk"
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or spark.ledgerrisk.lake to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="ledgerrisk-")
    spark.conf.set(LAKE_OPTION, root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the lake."""
    return f"{lake_dir(spark).rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for ``DataFrame.checkpoint``; sets the session's only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(lake_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df):
    """Compute ``df`` once into the session's checkpoint folder and return the stored copy.

    Used where one intermediate feeds several branches of a plan: the
    branches then read the stored rows instead of recomputing (and
    rescanning) the whole lineage, and the copy survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What is computed inside runs in more tasks as tables grow, not in larger ones; the session's settings return after.

    For steps that sort or group many rows.  It acts on eager work such as
    ``materialize``, not on frames that are only defined inside.
    """
    before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
    try:
        for key, value in SMALL_TASKS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
