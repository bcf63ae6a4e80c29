"""Declared schemas of the raw input tables.

Reading with a declared schema fixes column types at the scan instead of trusting whatever the
files carry, and lets Spark prune columns and push filters into the Parquet reader.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_USER_ATTRIBUTES = [
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
    StructField("exp_group", IntegerType()),
]

FEED_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("post_id", LongType()),
    StructField("action", StringType()),
    StructField("time", TimestampNTZType()),
    *_USER_ATTRIBUTES,
])

MESSAGE_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("receiver_id", LongType()),
    StructField("time", TimestampNTZType()),
    *_USER_ATTRIBUTES,
])

REGISTRATIONS = StructType([
    StructField("user_id", LongType()),
    StructField("registered_on", DateType()),
    StructField("source", StringType()),
])

TARIFF_PLANS = StructType([
    StructField("plan_name", StringType()),
    StructField("monthly_fee", DoubleType()),
    StructField("minutes_included", IntegerType()),
    StructField("messages_included", IntegerType()),
    StructField("mb_included", IntegerType()),
    StructField("rub_per_minute", DoubleType()),
    StructField("rub_per_message", DoubleType()),
    StructField("rub_per_gb", DoubleType()),
])

SUBSCRIBERS = StructType([
    StructField("subscriber_id", LongType()),
    StructField("age", IntegerType()),
    StructField("city", StringType()),
    StructField("plan_name", StringType()),
    StructField("reg_date", DateType()),
    StructField("churn_date", DateType()),
])

USAGE_RECORDS = StructType([
    StructField("record_id", LongType()),
    StructField("subscriber_id", LongType()),
    StructField("kind", StringType()),
    StructField("started_at", TimestampNTZType()),
    StructField("amount", DoubleType()),
])

RIDE_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("created_at", TimestampNTZType()),
    StructField("zone", StringType()),
    StructField("distance_km", DoubleType()),
    StructField("duration_min", DoubleType()),
    StructField("status", StringType()),
    StructField("fare", DoubleType()),
])

DOCUMENTS = StructType([
    StructField("doc_id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("source", StringType()),
    StructField("n_chars", LongType()),
])

LABELS = StructType([
    StructField("doc_id", LongType()),
    StructField("quality", IntegerType()),
    StructField("toxic", IntegerType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "registrations": REGISTRATIONS,
    "tariff_plans": TARIFF_PLANS,
    "subscribers": SUBSCRIBERS,
    "usage_records": USAGE_RECORDS,
    "ride_orders": RIDE_ORDERS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}
