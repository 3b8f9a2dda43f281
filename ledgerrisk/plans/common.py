"""Helpers shared by the jobs: table loading and write-then-read of layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.config import run_dir, use_utc
from ledgerrisk.operators.cleaning import silver_transactions, silver_with_rejects
from ledgerrisk.operators.profile import window_bounds
from ledgerrisk.sources.layers import append_layer, overwrite_layer
from ledgerrisk.sources.tables import read_table


def start(spark: SparkSession) -> None:
    use_utc(spark)


def bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, source_dir, "bronze_txn")


def silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_transactions(bronze(spark, source_dir))


def window_silver(spark: SparkSession, source_dir: str, as_of, days: int = 30) -> DataFrame:
    """Silver rows for one trailing window, read from the part of bronze that can hold them.

    An event-time text starts with its local date, at most one day from the
    UTC date.  As a range on the stored text, this reaches the Parquet scan,
    which skips row groups outside it; the window's exact bounds still apply.
    """
    first, after = window_bounds(as_of, days)
    text = F.col("timestamp")
    near = ((text >= str(first.date() - dt.timedelta(days=1))) & (text < str(after.date() + dt.timedelta(days=1))))
    return silver_transactions(bronze(spark, source_dir).where(near))


def silver_and_rejects(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return silver_with_rejects(bronze(spark, source_dir))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_dir(spark, job)


def write_layer(df: DataFrame, path: str, partition_by: list[str] | tuple = (), mode: str = "overwrite",
                watch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write ``df`` and return the stored rows, read back with the same schema and column order.

    ``watch`` observes the rows of an overwritten layer as they are written.
    """
    if mode == "append":
        append_layer(df, path, partition_by)
    else:
        overwrite_layer(df, path, partition_by, watch)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
