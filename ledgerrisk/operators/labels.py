"""Targets, keyed sampling, splits, process dates and default events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.functions import keyed_uniform

# Default rates of the simulated outcome: stressed accounts, everyone else.
STRESSED_RATE = 0.15
BASE_RATE = 0.02
SEED = 42


def stratified_flag(df: DataFrame, stratum: str = "behavioral_stress_flag", rates: dict | None = None,
                    default_rate: float = BASE_RATE, key: str = "account_id", seed: int = SEED,
                    out: str = "observed_default_flag", purpose: str = "default") -> DataFrame:
    """Flag a reproducible keyed sample of the rows at a rate per stratum; every row is kept."""
    if stratum not in df.columns:
        raise ValueError(f"stratum column {stratum!r} is missing")
    rates = {1: STRESSED_RATE} if rates is None else rates
    rate = F.lit(default_rate)
    for value, r in sorted(rates.items(), reverse=True):
        rate = F.when(F.col(stratum) == value, F.lit(r)).otherwise(rate)
    u = keyed_uniform(seed, purpose, F.col(key))
    return df.withColumn(out, F.when(u < rate, F.lit(1)).otherwise(F.lit(0)))


def stratified_split(df: DataFrame, label: str = "observed_default_flag", key: str = "account_id",
                     test: float = 0.3, seed: int = SEED, out: str = "is_test") -> DataFrame:
    """Reproducible split keeping class shares: per class the first round-half-up(test x n) rows by draw.

    Rows are ranked by (draw, key) inside each class with a range-bucketed
    rank: the draw is uniform on [0, 1), so equal-width buckets of it hold
    about equal row counts.  Bucket sizes are prefix-summed in a small table
    and the final rank is computed inside each bucket, so no task sorts a
    whole class.
    """
    v = keyed_uniform(seed, "split", F.col(key))
    ranked = exact_rank(df.withColumn("_v", v), [label], "_v", key)
    n_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    cut = F.floor(F.col("_class_n") * test + 0.5)
    return (ranked.join(n_class, [label])
            .withColumn(out, F.col("_rank") <= cut)
            .drop("_v", "_rank", "_class_n"))


def exact_rank(df: DataFrame, groups: list[str], value: str, tiebreak: str, buckets: int = 1024) -> DataFrame:
    """1-based rank of each row by (value, tiebreak) within ``groups``; ``value`` must lie in [0, 1).

    Rows are bucketed by value range; bucket counts form a small table whose
    running totals give each bucket's offset, and the rank inside a bucket
    is a window over that bucket only.
    """
    b = F.least(F.floor(F.col(value) * buckets).cast("int"), F.lit(buckets - 1))
    staged = df.withColumn("_bucket", b)
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bn").over(w_off), F.lit(0))).drop("_bn")
    w_in = Window.partitionBy(*groups, "_bucket").orderBy(value, tiebreak)
    return (staged.join(offsets, [*groups, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(w_in))
            .drop("_bucket", "_offset"))


def process_dates(calendar: DataFrame, column: str = "process_date") -> DataFrame:
    """Registered process dates: trimmed, valid YYYY-MM-DD calendar dates, each once."""
    text = F.trim(F.col(column))
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return calendar.select(parsed.alias("process_date")).where(F.col("process_date").isNotNull()).distinct()


def normalise_event_type(col: str = "event_type"):
    return F.upper(F.trim(F.col(col)))


def outcome_dates(events: DataFrame) -> DataFrame:
    """Distinct (account, event date) pairs of credit events with a known date; re-reports collapse."""
    return (events.where(F.col("event_date").isNotNull())
            .select("account_id", "event_date").distinct())


def horizon_label(snapshots: DataFrame, events: DataFrame, horizon: int = 180,
                  observed_through=None, out: str = "default_within_180d") -> DataFrame:
    """1 if an outcome falls in (d, min(d + horizon, observed_through)]; else 0 if the horizon is fully
    observed; else NULL.

    An as-of join: snapshots and outcomes of an account are merged by date,
    and a running value from the latest date backwards gives each snapshot
    the next outcome after it.  No table is larger than both together.
    """
    from ledgerrisk.operators.profile import as_date

    through = F.lit(as_date(observed_through))
    snaps = snapshots.select("account_id", "process_date").distinct()
    merged = snaps.select("account_id", F.col("process_date").alias("_date"), F.lit(None).cast("date").alias("_outcome")).unionByName(
        outcome_dates(events).select("account_id", F.col("event_date").alias("_date"), F.col("event_date").alias("_outcome")))
    # On one date the snapshot comes first, so its own day's outcome is not ahead of it.
    later = (Window.partitionBy("account_id").orderBy(F.desc("_date"), F.asc_nulls_first("_outcome"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = merged.withColumn("_next", F.last("_outcome", ignorenulls=True).over(later)).where(F.col("_outcome").isNull())
    hit = F.col("_next") <= F.least(F.date_add("_date", horizon), through)
    full = F.date_add("_date", horizon) <= through
    return following.select("account_id", F.col("_date").alias("process_date"), F.when(hit, F.lit(1)).when(full, F.lit(0)).alias(out))
