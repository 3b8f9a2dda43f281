"""Shared pieces of the streaming jobs: sources, checkpoints and replay-safe sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.config import use_utc
from ledgerrisk.sources.layers import read_if_present

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> None:
    """UTC session; RocksDB state (spills to disk, survives restarts) unless the session chose a provider."""
    use_utc(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream, e.g. a landed copy of a topic or the bronze folder.

    A single local file is streamed as the one matching file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_done(writer, checkpoint: str) -> None:
    """Process every available record, then stop; offsets are committed to ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing it: a replayed batch is not doubled."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{root}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The last written version of each key across per-batch update folders."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    updates = read_if_present(spark, root, full)
    if updates is None:
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    last = F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch_id")
    rest = [c for c in cols if c not in keys]
    return (updates.groupBy(*keys).agg(last.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*cols))


def rows_in_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    stored = read_if_present(spark, root, schema)
    return spark.createDataFrame([], schema) if stored is None else stored

