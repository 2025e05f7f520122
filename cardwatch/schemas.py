"""Declared schemas for every table and message the engine reads or writes.

Nothing is inferred: sources are read with these types so that a malformed
file fails loudly instead of changing the plan.
"""

from pyspark.sql import types as T

S, D, B, TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

CARD_ACCOUNTS = T.StructType([
    T.StructField("card_id", S),
    T.StructField("home_country", S),
    T.StructField("opened_on", T.DateType()),
    T.StructField("card_status", S),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", S),
    T.StructField("card_id", S),
    T.StructField("amount", D),
    T.StructField("currency", S),
    T.StructField("merchant", S),
    T.StructField("country", S),
    T.StructField("city", S),
    T.StructField("event_time", TS),
    T.StructField("is_fraud_label", B),
    T.StructField("ingested_at", TS),
])

TRANSACTION_FEED = T.StructType([
    T.StructField("kafka_key", S),
    T.StructField("kafka_value", S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", TS),
])

ALERT_FEED = T.StructType([
    T.StructField("kafka_value", S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", TS),
])

# The stored alert table: times stay ISO-8601 text and details JSON text, as
# the alert service keeps them.
ALERT_TABLE = T.StructType([
    T.StructField("alert_id", S),
    T.StructField("transaction_id", S),
    T.StructField("card_id", S),
    T.StructField("amount", D),
    T.StructField("signal_type", S),
    T.StructField("score", D),
    T.StructField("window_start", S),
    T.StructField("window_end", S),
    T.StructField("detected_at", S),
    T.StructField("details", S),
])
ALERT_FIELDS = [f.name for f in ALERT_TABLE.fields]

# Alerts as the signals produce them: times are instants.
SIGNAL_ALERT = T.StructType([
    T.StructField("alert_id", S),
    T.StructField("transaction_id", S),
    T.StructField("card_id", S),
    T.StructField("amount", D),
    T.StructField("signal_type", S),
    T.StructField("score", D),
    T.StructField("window_start", TS),
    T.StructField("window_end", TS),
    T.StructField("detected_at", TS),
    T.StructField("details", S),
])
SIGNAL_ALERT_FIELDS = [f.name for f in SIGNAL_ALERT.fields]

# A validated transaction as landed from the feed.
VALID_TRANSACTION = T.StructType([
    T.StructField("transaction_id", S),
    T.StructField("card_id", S),
    T.StructField("amount", D),
    T.StructField("currency", S),
    T.StructField("merchant", S),
    T.StructField("country", S),
    T.StructField("city", S),
    T.StructField("event_time", TS),
    T.StructField("is_fraud_label", B),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])
VALID_TRANSACTION_FIELDS = [f.name for f in VALID_TRANSACTION.fields]

# Fields of a transaction record on the wire.
TRANSACTION_RECORD_FIELDS = [
    "transaction_id", "card_id", "amount", "currency", "merchant",
    "country", "city", "timestamp", "is_fraud_label",
]

CITY_LOCATIONS = T.StructType([
    T.StructField("city", S),
    T.StructField("country", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

TABLES = {
    "card_accounts": CARD_ACCOUNTS,
    "card_transactions": CARD_TRANSACTIONS,
    "transaction_feed": TRANSACTION_FEED,
    "card_alerts": ALERT_TABLE,
    "alert_feed": ALERT_FEED,
    "city_locations": CITY_LOCATIONS,
}
