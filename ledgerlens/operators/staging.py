"""Staging: the four cleaned relations every model reads.

Staging drops rows without a record id, lower-cases category codes (without
trimming, so stray spaces and unknown codes stay visible to the quality
checks), adds calendar dates and, for transactions, makes money exact.  It
never de-duplicates: repeated deliveries flow on and the checks report them.
Each function is a narrow projection plus a filter, so Catalyst fuses it with
whatever reads it and pushes the id filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY, flag


def stg_users(users: DataFrame) -> DataFrame:
    """Users with an id; e-mail dropped; categories lower-cased; signup date and month."""
    signup_date = F.col("created_at").cast("date")
    return users.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.lower("country").alias("country"),
        F.lower("device_type").alias("device_type"),
        F.lower("kyc_status").alias("kyc_status"),
        F.lower("plan_type").alias("plan_type"),
        F.lower("age_bucket").alias("age_bucket"),
        signup_date.alias("signup_date"),
        F.trunc(signup_date, "month").alias("signup_month"),
    )


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions with an id and a positive raw amount, money as decimal(18,2).

    The amount test runs on the raw double before the cast, so a sub-cent
    amount such as 0.004 is kept and becomes 0.00.  The raw country column is
    dropped: a transaction's country is its user's.
    """
    tx_date = F.col("created_at").cast("date")
    status = F.lower("status")
    return transactions.filter(F.col("transaction_id").isNotNull() & (F.col("amount") > 0)).select(
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        tx_date.alias("transaction_date"),
        F.trunc(tx_date, "month").alias("transaction_month"),
        F.col("amount").try_cast(MONEY).alias("amount"),
        F.upper("currency").alias("currency"),
        F.lower("type").alias("transaction_type"),
        F.lower("merchant_category").alias("merchant_category"),
        status.alias("status"),
        flag(status == "completed").alias("is_completed"),
    )


def stg_app_events(events: DataFrame) -> DataFrame:
    """App events with an id; type and platform lower-cased; event date."""
    return events.filter(F.col("event_id").isNotNull()).select(
        F.col("event_id"),
        F.col("user_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("created_at").cast("date").alias("event_date"),
        F.lower("event_type").alias("event_type"),
        F.lower("platform").alias("platform"),
    )


def stg_cards(cards: DataFrame) -> DataFrame:
    """Cards with an id; type, status and plan lower-cased; issue date."""
    return cards.filter(F.col("card_id").isNotNull()).select(
        F.col("card_id"),
        F.col("user_id"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("created_at").cast("date").alias("issued_date"),
        F.lower("card_type").alias("card_type"),
        F.lower("status").alias("card_status"),
        F.lower("plan_type").alias("plan_type"),
    )


def completed(staged_transactions: DataFrame) -> DataFrame:
    """Staged transactions whose status is exactly 'completed'."""
    return staged_transactions.filter(F.col("status") == "completed")


# Reference SQL (DuckDB) for the staged relations, as common table
# expressions over the raw tables users, bank_transactions, app_events and cards.
STAGED_RELATIONS_SQL = """
stg_users AS (
    SELECT user_id, created_at, lower(country) AS country, lower(device_type) AS device_type,
           lower(kyc_status) AS kyc_status, lower(plan_type) AS plan_type,
           lower(age_bucket) AS age_bucket, CAST(created_at AS DATE) AS signup_date,
           CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS signup_month
    FROM users WHERE user_id IS NOT NULL
),
stg_transactions AS (
    SELECT transaction_id, user_id, created_at, CAST(created_at AS DATE) AS transaction_date,
           CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS transaction_month,
           CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency,
           lower(type) AS transaction_type, lower(merchant_category) AS merchant_category,
           lower(status) AS status,
           CAST(CASE WHEN lower(status) = 'completed' THEN 1 ELSE 0 END AS INTEGER) AS is_completed
    FROM bank_transactions WHERE transaction_id IS NOT NULL AND amount > 0
),
stg_app_events AS (
    SELECT event_id, user_id, created_at, CAST(created_at AS DATE) AS event_date,
           lower(event_type) AS event_type, lower(platform) AS platform
    FROM app_events WHERE event_id IS NOT NULL
),
stg_cards AS (
    SELECT card_id, user_id, created_at, CAST(created_at AS DATE) AS issued_date,
           lower(card_type) AS card_type, lower(status) AS card_status, lower(plan_type) AS plan_type
    FROM cards WHERE card_id IS NOT NULL
)
"""

STAGED_USERS_SQL = "WITH " + STAGED_RELATIONS_SQL + " SELECT * FROM stg_users"
STAGED_TRANSACTIONS_SQL = "WITH " + STAGED_RELATIONS_SQL + " SELECT * FROM stg_transactions"
STAGED_APP_EVENTS_SQL = "WITH " + STAGED_RELATIONS_SQL + " SELECT * FROM stg_app_events"
STAGED_CARDS_SQL = "WITH " + STAGED_RELATIONS_SQL + " SELECT * FROM stg_cards"
