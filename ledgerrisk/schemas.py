"""Declared schemas and column contracts of the layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields a producer sends in each transaction message, in message order.
PAYLOAD_COLUMNS = ["transaction_id", "account_id", "amount", "merchant_id", "transaction_type", "timestamp"]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

BRONZE_COLUMNS = PAYLOAD_COLUMNS + ["ingested_at"]

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

BRONZE_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])

SILVER_COLUMNS = BRONZE_COLUMNS + ["event_time", "event_date", "event_hour", "is_weekend"]

GOLD_COLUMNS = [
    "account_id", "spend_30d", "txn_count_30d", "avg_amount_30d", "spend_volatility_30d",
    "merchant_diversity_30d", "recency_days", "low_activity_flag_30d", "high_value_txn_ratio_30d",
]

FEATURE_COLUMNS = ["account_id", "spend_30d", "txn_count_30d", "spend_per_txn_30d", "recency_days_is_inactive_30d"]

TRAINING_COLUMNS = FEATURE_COLUMNS + ["behavioral_stress_flag"]

# Inputs of the explainable PD model, in the order its coefficients are published.
MODEL_FEATURES = ["spend_per_txn_30d", "txn_count_30d", "recency_days_is_inactive_30d", "behavioral_stress_flag"]

# Columns each produced layer must hold (its data contract).
LAYER_CONTRACTS = {
    "gold": GOLD_COLUMNS,
    "features": FEATURE_COLUMNS,
    "training": FEATURE_COLUMNS + ["behavioral_stress_flag", "observed_default_flag"],
}
