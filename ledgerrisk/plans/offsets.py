"""Bounded loads of the topic, each starting where the last one ended, with a ledger of offsets.

The ledger is a table of its own beside bronze.  A load first writes its rows to
a bronze partition numbered after the loads so far, and then its ledger rows.  A
load that stopped in between is repeated from the same offsets into the same
partition, so each record is in bronze once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerrisk.config import materialize
from ledgerrisk.plans.common import output_dir, start, write_layer
from ledgerrisk.plans.landing import land_records, topic_records
from ledgerrisk.sources.layers import read_if_present
from ledgerrisk.sources.topic import read_topic

SOURCE = ["topic", "partition"]
_LEDGER = "topic string, partition int, load_date date, start_offset long, end_offset long, records long, load int"


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    stored = read_if_present(spark, f"{root}/ledger", _LEDGER)
    return spark.createDataFrame([], _LEDGER) if stored is None else stored


def next_offsets(ledger: DataFrame) -> str:
    """Where the next read of each partition starts, as the topic source takes it; everything if nothing was read."""
    offsets: dict[str, dict[str, int]] = {}
    for row in ledger.groupBy(*SOURCE).agg(F.max("end_offset").alias("end")).collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = row["end"]
    return json.dumps(offsets, sort_keys=True) if offsets else "earliest"


def _by_load_date(records: DataFrame, reached: DataFrame) -> DataFrame:
    """``records`` with ``load_date``: the latest UTC date of any timestamp up to their own offset.

    Found from the first offset of each date, a small table.  Nearly every
    record belongs to its own date; only those behind a later date are looked
    up in their partition's list of dates.
    """
    own = records.withColumn("load_date", F.to_date("timestamp"))
    firsts = own.groupBy(*SOURCE, "load_date").agg(F.min("offset").alias("first")).unionByName(
        reached.select(*SOURCE, F.col("last_date").alias("load_date"), F.col("end").alias("first")))
    firsts = materialize(firsts.groupBy(*SOURCE, "load_date").agg(F.min("first").alias("first")))
    later = Window.partitionBy(*SOURCE).orderBy(F.desc("load_date")).rowsBetween(Window.unboundedPreceding, -1)
    spans = firsts.withColumn("until", F.min("first").over(later))
    lists = firsts.groupBy(*SOURCE).agg(F.collect_list(F.struct("load_date", "first")).alias("dates"))
    behind = F.array_max(F.transform(F.filter("dates", lambda d: d["first"] <= F.col("offset")), lambda d: d["load_date"]))
    in_time = (F.col("offset") < F.col("until")) | F.col("until").isNull()
    return (own.join(spans.select(*SOURCE, "load_date", "until"), [*SOURCE, "load_date"]).join(lists, SOURCE)
            .withColumn("load_date", F.when(in_time, F.col("load_date")).otherwise(behind)).drop("until", "dates"))


def load_topic_days(records: DataFrame, root: str) -> DataFrame:
    """Appends the records behind the stored offsets to bronze under ``root`` and returns the whole ledger.

    ``records`` has the topic source's columns.  Loading the same records again
    adds nothing.
    """
    spark = records.sparkSession
    ledger = materialize(stored_ledger(spark, root))
    reached = ledger.groupBy(*SOURCE).agg(F.max("end_offset").alias("end"), F.max("load_date").alias("last_date"))
    new = records.join(reached.select(*SOURCE, "end"), SOURCE, "left").where(F.col("end").isNull() | (F.col("offset") >= F.col("end"))).drop("end")
    loads = (_by_load_date(new.select(*SOURCE, "offset", "timestamp"), reached).groupBy(*SOURCE, "load_date")
             .agg(F.min("offset").alias("lowest"), (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("records")))
    before = F.lag("end_offset").over(Window.partitionBy(*SOURCE).orderBy("load_date"))
    number = ledger.agg(F.coalesce(F.max("load") + 1, F.lit(0))).first()[0]
    loads = materialize(loads.join(reached.select(*SOURCE, "end"), SOURCE, "left").select(
        *SOURCE, "load_date", F.coalesce(before, "end", "lowest").alias("start_offset"), "end_offset", "records", F.lit(number).alias("load")))
    if not loads.isEmpty():
        write_layer(land_records(new).withColumn("load", F.lit(number)), f"{root}/bronze", ["load"])
        write_layer(loads, f"{root}/ledger", ["load"])
    # A day that was loaded in several reads is one row.
    days = ledger.unionByName(loads).groupBy(*SOURCE, "load_date").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"), F.sum("records").alias("records"))
    return days.withColumn("missing_offsets", F.col("end_offset") - F.col("start_offset") - F.col("records"))


def topic_offset_ledger(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the landed topic day by day; one ledger row per partition and day shows any skipped offsets."""
    return load_topic_days(topic_records(spark, source_dir), output_dir(spark, "topic_loads", out_dir))


def load_live_topic(spark: SparkSession, servers: str, topic: str, root: str) -> DataFrame:
    """The same from a Kafka topic: reads from the stored end offsets to the latest ones."""
    start(spark)
    return load_topic_days(read_topic(spark, servers, topic, next_offsets(stored_ledger(spark, root))), root)
