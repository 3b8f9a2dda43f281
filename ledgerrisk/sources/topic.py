"""The transactions topic: bounded reads and decoding of its JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.schemas import PAYLOAD_COLUMNS, TRANSACTION_SCHEMA

# Every field is parsed as a variant, which keeps its JSON type; ``_end`` marks the closing record.
_END = "_end"
_DECODE_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(c, T.VariantType()) for c in PAYLOAD_COLUMNS] + [T.StructField(_END, T.LongType())]))
# JSON types that each kind of field accepts, as named by ``schema_of_variant``.
_ACCEPTED = {"bigint": "BIGINT", "double": r"(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))", "string": "STRING"}


def topic_options(servers: str, topic: str, starting: str = "earliest", ending: str = "latest") -> dict[str, str]:
    """Options of one bounded read; ``starting`` and ``ending`` may be JSON with an offset per partition."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting, "endingOffsets": ending}


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest") -> DataFrame:
    """Bounded batch read of a Kafka topic (needs the Kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**topic_options(servers, topic, starting, ending)).load()


def decode_transactions(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode UTF-8 JSON payloads into the six typed transaction fields plus ``is_corrupt``.

    Ids must be JSON integers within signed 64 bits; the amount any JSON
    number (NaN included) but not a quoted one; the three text fields JSON
    strings, kept exactly.  Unknown fields are ignored, whatever they hold,
    and missing ones are NULL.  A payload that is not exactly one JSON object,
    or that holds a field of the wrong type, is marked corrupt with its
    unusable fields NULL.  A NULL value (a tombstone) decodes to six NULLs and
    is not corrupt.

    The parser stops after the first complete value.  Each payload is
    therefore parsed as the first of two array elements, the second holding
    the payload's hash: text after the object breaks the array or hides the hash.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != value])
    text = F.col(value).cast("string")
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(f', {{"{_END}": '), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, _DECODE_SCHEMA, {"allowSingleQuotes": "false"})
    staged = df.select(*keep, F.col(value).isNotNull().alias("_sent"), mark.alias("_mark"), parsed.alias("_all"))
    whole = (F.size("_all") == 2) & F.col("_all")[0].isNotNull() & (F.col("_all")[1][_END] == F.col("_mark"))
    staged = staged.select(*keep, "_sent", F.when(whole, F.col("_all")[0]).alias("_d"))

    fields, wrong = [], F.col("_d").isNull()
    for field in TRANSACTION_SCHEMA.fields:
        found, kind = F.col(f"_d.{field.name}"), field.dataType.simpleString()
        json_type = F.schema_of_variant(found)
        fits = json_type.rlike(f"^{_ACCEPTED[kind]}$")
        fields.append(F.when(fits, F.try_variant_get(found, "$", kind)).alias(field.name))
        wrong = wrong | F.coalesce(~fits & (json_type != "VOID"), F.lit(False))
    return staged.select(*keep, *fields, (F.col("_sent") & wrong).alias("is_corrupt"))


def stamp_ingestion(df: DataFrame, at=None) -> DataFrame:
    """Add ``ingested_at``: one value for the whole run (the clock, or ``at`` when replaying)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingested_at", stamp)
