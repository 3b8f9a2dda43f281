"""What became of accounts: warnings ahead of their defaults, and default rates by age of the account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerrisk.config import materialize
from ledgerrisk.operators.cleaning import silver_transactions
from ledgerrisk.operators.profile import account_snapshots, as_date
from ledgerrisk.plans.common import bronze, silver
from ledgerrisk.plans.events import account_default_history
from ledgerrisk.plans.snapshots import HORIZON, OBSERVED_THROUGH, registered_dates, snapshot_training
from ledgerrisk.schemas import BRONZE_COLUMNS


def first_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each defaulted account with the date of its first credit event."""
    history = account_default_history(spark, source_dir).where(F.col("first_event_date").isNotNull())
    return history.select("account_id", F.col("first_event_date").alias("first_default_date"))


def early_warning_lead_time(spark: SparkSession, source_dir: str, days: int = HORIZON) -> DataFrame:
    """Per defaulted account: snapshots in the ``days`` before, how many were stressed, and how early the first of them was.

    A snapshot depends on its own account only, so the other accounts' rows
    are left out before they are validated and profiled.
    """
    defaults = materialize(first_defaults(spark, source_dir))
    rows = silver_transactions(bronze(spark, source_dir).join(defaults, "account_id", "left_semi").select(*BRONZE_COLUMNS))
    flags = snapshot_training(account_snapshots(rows, registered_dates(spark, source_dir))).select("account_id", "process_date", "behavioral_stress_flag")
    ahead = F.datediff("first_default_date", "process_date")
    stressed = F.col("behavioral_stress_flag") == 1
    found = flags.join(defaults, "account_id").where(ahead.between(1, days)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(stressed).alias("stressed_snapshots"),
        F.min(F.when(stressed, F.col("process_date"))).alias("first_stressed_date"))
    return defaults.join(found, "account_id", "left").select(
        "account_id", "first_default_date", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("snapshots", "stressed_snapshots")),
        "first_stressed_date", F.datediff("first_default_date", "first_stressed_date").alias("lead_days"))


def default_vintage_curves(spark: SparkSession, source_dir: str, observed_through=OBSERVED_THROUGH) -> DataFrame:
    """Per month of first activity and months since: the share of its accounts that has defaulted by then.

    Accounts collapse to one count per vintage and month of default, so only
    that small table is expanded into curves.
    """
    def month(date) -> F.Column:
        return F.trunc(date, "month")

    through = F.lit(as_date(observed_through))
    opened = silver(spark, source_dir).groupBy("account_id").agg(month(F.to_date(F.min("event_time"))).alias("vintage"))
    age = F.greatest(F.months_between(month("first_default_date"), "vintage"), F.lit(0)).cast("int")
    age = F.when(F.col("first_default_date").isNotNull(), age)
    counts = (opened.join(first_defaults(spark, source_dir), "account_id", "left").groupBy("vintage", age.alias("months_on_book"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The last month counts once it has ended.
    whole = F.months_between(month(F.date_add(through, 1)), "vintage").cast("int")
    curves = (counts.groupBy("vintage").agg(F.sum("n").alias("accounts")).where(whole > 0)
              .select("vintage", "accounts", F.explode(F.sequence(F.lit(0), whole - 1)).alias("months_on_book")))
    so_far = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    defaulted = F.coalesce(F.sum("n").over(so_far), F.lit(0))
    return (curves.join(counts, ["vintage", "months_on_book"], "left")
            .select("vintage", "months_on_book", "accounts", defaulted.alias("defaulted_accounts"))
            .withColumn("cumulative_default_rate", F.col("defaulted_accounts") / F.col("accounts")))
