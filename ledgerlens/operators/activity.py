"""Daily user activity and the active-user metrics built on it.

``int_user_activity`` has one row per user and day with any app event or
completed transaction.  Rather than aggregating both sides and joining them
(two aggregations plus a full outer join), both sides are projected into one
shape, unioned and aggregated once: one shuffle, with map-side partial
aggregation so a very busy user is pre-combined before the exchange.  Rows
whose user or day is NULL keep a side tag in the grouping key, so an event day
and a transaction day of an unknown user stay two rows, as two unmatched
groups of a full outer join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY_SUM, exact_mean, zero_money_sum
from ledgerlens.operators.staging import completed

ACTIVITY_COLUMNS = (
    "user_id",
    "activity_date",
    "n_events",
    "unique_event_types",
    "n_transactions",
    "total_amount",
    "avg_transaction_amount",
    "is_active",
)


def _unmatched_side(side: str):
    """Grouping tag: NULL when user and day can match, else the side's name."""
    return F.when(F.col("user_id").isNull() | F.col("activity_date").isNull(), F.lit(side))


def activity_inputs(staged_events: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Events and completed transactions in one shape, ready to be grouped by user-day."""
    events = staged_events.select(
        "user_id",
        F.col("event_date").alias("activity_date"),
        F.lit(1).alias("is_event"),
        "event_type",
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    ).withColumn("side", _unmatched_side("events"))
    transactions = completed(staged_transactions).select(
        "user_id",
        F.col("transaction_date").alias("activity_date"),
        F.lit(0).alias("is_event"),
        F.lit(None).cast("string").alias("event_type"),
        "amount",
    ).withColumn("side", _unmatched_side("transactions"))
    return events.unionByName(transactions)


def summarize_activity(inputs: DataFrame) -> DataFrame:
    """Group unioned activity rows into the per user-day measures."""
    grouped = inputs.groupBy("user_id", "activity_date", "side").agg(
        F.sum("is_event").cast("long").alias("n_events"),
        F.count_distinct("event_type").cast("long").alias("unique_event_types"),
        F.sum(1 - F.col("is_event")).cast("long").alias("n_transactions"),
        F.sum("amount").alias("total_amount"),
    )
    return grouped.select(
        "user_id",
        "activity_date",
        "n_events",
        "unique_event_types",
        "n_transactions",
        F.coalesce(F.col("total_amount").cast(MONEY_SUM), zero_money_sum()).alias("total_amount"),
        F.coalesce(exact_mean("total_amount", "n_transactions"), F.lit(0.0)).alias("avg_transaction_amount"),
        F.lit(1).alias("is_active"),
    )


def int_user_activity(staged_events: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """One row per user and day with an app event or a completed transaction."""
    return summarize_activity(activity_inputs(staged_events, staged_transactions))


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (user_id, activity_date) with both known; already unique in the activity model."""
    return activity.filter(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull()).select(
        "user_id", "activity_date"
    )
