"""Schemas and constants for the event log."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event types emitted by the shop and their corresponding count metrics.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
TYPE_METRICS = ("num_views", "num_carts", "num_remove_from_carts", "num_purchases")
METRICS = (*TYPE_METRICS, "num_events")
METRICS_DDL = ", ".join(f"{metric} bigint" for metric in METRICS)

# Dimension columns used for best-seller rankings.
DIMENSIONS = ("product_id", "brand", "category_code")

PRICE_TYPE = DecimalType(18, 2)
AMOUNT_TYPE = DecimalType(38, 2)

RAW_EVENT_SCHEMA = StructType(
    [
        StructField("event_time", StringType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)
SHOP_EVENTS_SCHEMA = StructType(
    [*RAW_EVENT_SCHEMA, StructField("log_file", StringType())]
)
LATE_EVENTS_SCHEMA = StructType(
    [StructField("received_at", TimestampNTZType()), *RAW_EVENT_SCHEMA]
)

# Events have no primary key: rows are duplicates when their raw values match in all these columns.
EVENT_KEY_COLUMNS = tuple(RAW_EVENT_SCHEMA.fieldNames())

# Columns required in every export by the standard reports.
REPORT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)
