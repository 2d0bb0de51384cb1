"""Explicit schemas of the tables the engine reads and writes."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)

TRANSFERS = StructType(
    [
        StructField("tx_id", LongType()),
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("direction", StringType()),
        StructField("asset", StringType()),
        StructField("amount_usd", MONEY),
        StructField("to_address", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]

# Landing lines: every payload field is raw text.
TRANSFER_FEED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("tx_id", StringType()),
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("direction", StringType()),
        StructField("asset", StringType()),
        StructField("amount_usd", StringType()),
        StructField("to_address", StringType()),
        StructField("timestamp", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

ACCOUNTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("kyc_level", IntegerType()),
        StructField("status", StringType()),
        StructField("opened_at", TimestampNTZType()),
    ]
)

RULE_SETTINGS = StructType(
    [
        StructField("scenario_id", LongType()),
        StructField("scenario_name", StringType()),
        StructField("large_tx_usd", MONEY),
        StructField("band_lo_usd", MONEY),
        StructField("band_hi_usd", MONEY),
        StructField("rapid_fire_per_day", IntegerType()),
        StructField("velocity_24h_usd", MONEY),
        StructField("shared_min_users", IntegerType()),
        StructField("pass_window_hours", IntegerType()),
        StructField("pass_min_deposit_usd", MONEY),
        StructField("pass_ratio_lo", DecimalType(6, 3)),
        StructField("pass_ratio_hi", DecimalType(6, 3)),
        StructField("created_at", TimestampNTZType()),
    ]
)

CASE_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("user_id", StringType()),
        StructField("reviewed_at", TimestampNTZType()),
        StructField("outcome", StringType()),
        StructField("label", IntegerType()),
        StructField("analyst_note", StringType()),
    ]
)

ALERTS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("rule", StringType()),
        StructField("severity", StringType()),
        StructField("detail", StringType()),
        StructField("evidence", StringType()),
    ]
)
ALERT_COLUMNS = [f.name for f in ALERTS.fields]

RISK_SCORES = StructType(
    [
        StructField("user_id", StringType()),
        StructField("risk_score", LongType()),
        StructField("n_flags", LongType()),
        StructField("top_rule", StringType()),
    ]
)
SCORE_COLUMNS = [f.name for f in RISK_SCORES.fields]
