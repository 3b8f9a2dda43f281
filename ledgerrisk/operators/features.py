"""Gold to features and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.functions import half_up_ticket
from ledgerrisk.schemas import FEATURE_COLUMNS, TRAINING_COLUMNS

# Rule-based stress thresholds: a dormant account with a large ticket, or a
# sparse account (at most two transactions) with a very large ticket.
INACTIVE_TICKET = 35000
SPARSE_TICKET = 40000
SPARSE_MAX_TXNS = 2


def spend_per_txn(df: DataFrame, spend: str = "spend_30d", count: str = "txn_count_30d",
                  out: str = "spend_per_txn_30d") -> DataFrame:
    """Average ticket, half-up to 2 decimals in exact cents; 0 when the count is 0 or NULL."""
    return df.withColumn(out, half_up_ticket(spend, count))


def inactivity_flag(df: DataFrame, days: int = 30, recency: str = "recency_days",
                    out: str = "recency_days_is_inactive_30d") -> DataFrame:
    """1 when recency exceeds ``days``; 0 otherwise, NULL recency included."""
    return df.withColumn(out, F.when(F.col(recency) > days, F.lit(1)).otherwise(F.lit(0)))


def add_features(profile: DataFrame) -> DataFrame:
    """Gold rows with their derived features as further columns."""
    return profile.transform(spend_per_txn).transform(inactivity_flag)


def feature_table(profile: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Model features of each gold row: spend, count, ticket and inactivity."""
    keys = keys or []
    return add_features(profile).select(*FEATURE_COLUMNS[:1], *keys, *FEATURE_COLUMNS[1:])


def stress_rule(ticket, count, inactive, inactive_ticket: float = INACTIVE_TICKET,
                sparse_ticket: float = SPARSE_TICKET, max_txns: int = SPARSE_MAX_TXNS):
    t, n, i = (F.col(x) if isinstance(x, str) else x for x in (ticket, count, inactive))
    fires = ((i == 1) & (t > inactive_ticket)) | ((n <= max_txns) & (t > sparse_ticket))
    return F.when(fires, F.lit(1)).otherwise(F.lit(0))


def stress_flag(df: DataFrame, inactive_ticket: float = INACTIVE_TICKET, sparse_ticket: float = SPARSE_TICKET,
                max_txns: int = SPARSE_MAX_TXNS) -> DataFrame:
    """Add ``behavioral_stress_flag`` (strict comparisons; no noise)."""
    return df.withColumn("behavioral_stress_flag", stress_rule(
        "spend_per_txn_30d", "txn_count_30d", "recency_days_is_inactive_30d",
        inactive_ticket, sparse_ticket, max_txns))


def training_table(features: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The five feature columns plus the stress flag; the flag is a feature, not a target."""
    keys = keys or []
    out = stress_flag(features)
    return out.select(TRAINING_COLUMNS[0], *keys, *TRAINING_COLUMNS[1:])
