"""Bronze to silver: typing, validation, replay removal and calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions import is_finite, parse_event_time, utc_weekend
from ledgerrisk.schemas import BRONZE_COLUMNS, PAYLOAD_COLUMNS, SILVER_COLUMNS

# Reasons a bronze row is kept out of silver, in the order they are tested.
REJECT_REASONS = ["missing_id", "bad_time", "bad_amount", "non_positive_amount"]

MONEY = "decimal(18,2)"


def money(amount) -> F.Column:
    """A double amount as decimal(18,2), rounded half-up; NULL for NULL, NaN, infinite or too large."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(is_finite(c), c.try_cast(MONEY))


def calendar_columns(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add the UTC ``event_date`` and ``event_hour`` of the event time."""
    return df.withColumn("event_date", F.to_date(time_col)).withColumn("event_hour", F.hour(time_col))


def weekend_flag(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``is_weekend``: Saturday or Sunday in UTC; false when the time is NULL."""
    return df.withColumn("is_weekend", utc_weekend(time_col))


def reject_reason(event_time="event_time", amount_text="amount", amount_money="_money") -> F.Column:
    """The first reason that applies, or NULL for a row silver keeps."""
    return (
        F.when(F.col("transaction_id").isNull() | F.col("account_id").isNull(), F.lit("missing_id"))
        .when(F.col(event_time).isNull(), F.lit("bad_time"))
        .when(F.col(amount_money).isNull(), F.lit("bad_amount"))
        .when(F.col(amount_money) <= 0, F.lit("non_positive_amount"))
    )


def with_validation(bronze: DataFrame) -> DataFrame:
    """Bronze columns plus the parsed time, the decimal amount and ``reject_reason``."""
    return (
        bronze.withColumn("event_time", parse_event_time("timestamp"))
        .withColumn("_money", money("amount"))
        .withColumn("reject_reason", reject_reason())
    )


def split_invalid(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into (valid, rejected).

    Valid rows carry ``event_time`` and a decimal ``amount``.  Rejected rows
    keep the seven bronze columns unchanged plus ``reject_reason``: the
    first of missing_id, bad_time (unusable time text), bad_amount (NULL,
    NaN or infinite) and non_positive_amount (refunds and zeros).
    """
    checked = with_validation(bronze)
    valid = (
        checked.where(F.col("reject_reason").isNull())
        .select(*[F.col("_money").alias("amount") if c == "amount" else F.col(c) for c in BRONZE_COLUMNS],
                "event_time")
    )
    rejected = checked.where(F.col("reject_reason").isNotNull()).select(*BRONZE_COLUMNS, "reject_reason")
    return valid, rejected


def dedup_payloads(df: DataFrame, keep_time: str = "ingested_at", count_as: str | None = None) -> DataFrame:
    """One row per distinct payload (the six message columns, NULL equal to NULL, NaN to NaN).

    Keeps the earliest ``keep_time``; other columns that are functions of
    the payload (such as ``event_time``) are carried along.  A grouped
    aggregate, so replays collapse map-side before the shuffle and no single
    task ever holds a whole account.
    """
    extra = [c for c in df.columns if c not in PAYLOAD_COLUMNS and c != keep_time]
    aggs = [F.min(keep_time).alias(keep_time)] + [F.min(c).alias(c) for c in extra]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*PAYLOAD_COLUMNS).agg(*aggs)


def silver_from_valid(valid: DataFrame) -> DataFrame:
    """Deduplicate validated rows and add the calendar columns, in silver column order.

    ``event_time`` is recomputed from the grouped ``timestamp`` text rather
    than carried through the aggregate, so a later filter on event time (a
    trailing window) is pushed below the deduplication by Catalyst and only
    the window's rows are shuffled.
    """
    deduped = dedup_payloads(valid.drop("event_time"))
    timed = deduped.withColumn("event_time", parse_event_time("timestamp"))
    return timed.transform(calendar_columns).transform(weekend_flag).select(*SILVER_COLUMNS)


def silver_transactions(bronze: DataFrame) -> DataFrame:
    """Typed, validated, deduplicated transactions with calendar columns."""
    valid, _ = split_invalid(bronze)
    return silver_from_valid(valid)


def silver_with_rejects(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, rejected = split_invalid(bronze)
    return silver_from_valid(valid), rejected
