"""Stored layers: Parquet folders that jobs append to or replace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_layer(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows of one output partition into few tasks, letting adaptive execution split hot partitions
    and merge small ones, so each folder gets a few right-sized files rather than one per task."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The stored table, or None if nothing was ever written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_layer(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Append rows to a layer (the raw bronze layer is append-only)."""
    writer = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_layer(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                    watch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace a derived layer; when partitioned, only the partitions present in ``df`` are replaced.

    ``watch`` may observe the rows in the tasks that write them, where Spark
    counts each row once even if a task runs again.
    """
    rows = _rebalanced(df, partition_by)
    writer = (watch(rows) if watch else rows).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
