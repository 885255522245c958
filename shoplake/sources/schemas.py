"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

CLICK_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

BRONZE_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_timestamp", T.TimestampNTZType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

AMOUNT = T.DecimalType(38, 9)

FACT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_timestamp", T.TimestampType()),
    T.StructField("transaction_date", T.DateType()),
])

# The merged fact table also keeps the day on which a row landed, where a stream needs it.
STORED_FACT = T.StructType([*FACT_TRANSACTIONS.fields, T.StructField("batch_date", T.DateType())])

USER_ACTIVITY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
])

# The activity table written by the streaming job keeps the window bounds.
ACTIVITY_SINK = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("processed_date", T.DateType()),
])

BUCKET_OBJECTS = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("generation", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

FEATURES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("total_orders_last_30d", T.LongType()),
    T.StructField("total_spend_amount", AMOUNT),
    T.StructField("avg_session_duration_seconds", T.LongType()),
    T.StructField("days_since_last_order", T.LongType()),
    T.StructField("is_churned", T.LongType()),
])

PREDICTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("predicted_is_churned", T.LongType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("prediction_timestamp", T.TimestampType()),
])

QUARANTINE_REASON = T.StructField("reason", T.StringType())

FACT_COLUMNS = [f.name for f in FACT_TRANSACTIONS.fields]
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SINK.fields if f.name != "processed_date"]
BRONZE_COLUMNS = [f.name for f in BRONZE_TRANSACTIONS.fields]
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
