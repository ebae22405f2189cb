"""Declared schemas of the four raw exports.

Every field is nullable: the exports arrive uncleaned, no key is enforced and
any column may hold NULL.  Timestamps carry no time zone.
"""

from pyspark.sql import types as T

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("kyc_status", T.StringType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("age_bucket", T.StringType()),
    ]
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

APP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

CARDS_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("plan_type", T.StringType()),
    ]
)

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS = {
    "users": USERS_SCHEMA,
    "bank_transactions": TRANSACTIONS_SCHEMA,
    "app_events": APP_EVENTS_SCHEMA,
    "cards": CARDS_SCHEMA,
}

# Raw table name -> its record id column.
RAW_ID_COLUMNS = {
    "users": "user_id",
    "bank_transactions": "transaction_id",
    "app_events": "event_id",
    "cards": "card_id",
}
