"""What the marts need to know about each user's past, in one row that new activity can be added to.

The customer, retention, churn and funnel marts read a user's transactions,
events and cards only through sums, first and last dates, and the days and
months with activity.  ``user_histories`` gathers those in one pass, and
``merged_histories`` adds a later delivery to them without the rows before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY_SUM, flag
from ledgerlens.operators.funnel import MILESTONES

_SUMS = ("n_transactions", "total_transactions", "lifetime_value", "total_cards")
_FIRSTS = ("first_transaction_date", *MILESTONES.values())
_LASTS = ("last_transaction_date", "has_physical_card")
_DAYS = ("transaction_months", "active_days")


def user_histories(staged_transactions: DataFrame, staged_events: DataFrame, staged_cards: DataFrame) -> DataFrame:
    """One row per known user with a transaction, event or card.

    Rows are first combined by user and day, so that even the busiest user
    reaches the second step as one row a day.
    """
    paid = F.col("status") == "completed"
    transactions = staged_transactions.select(
        "user_id",
        F.when(paid, F.col("transaction_date")).alias("day"),
        F.lit(1).alias("n_transactions"),
        flag(paid).alias("total_transactions"),
        F.when(paid, F.col("amount")).alias("lifetime_value"),
    )
    events = staged_events.select(
        "user_id",
        F.col("event_date").alias("day"),
        *[flag(F.col("event_type") == event).alias(column) for event, column in MILESTONES.items()],
    )
    cards = staged_cards.select(
        "user_id", F.lit(1).alias("total_cards"), flag(F.col("card_type") == "physical").alias("has_physical_card")
    )
    rows = transactions.unionByName(events, allowMissingColumns=True).unionByName(cards, allowMissingColumns=True)
    daily = (
        rows.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "day")
        .agg(*[F.sum(c).alias(c) for c in _SUMS], *[F.max(c).alias(c) for c in (*MILESTONES.values(), "has_physical_card")])
    )
    transaction_day = F.when(F.col("total_transactions") > 0, F.col("day"))
    return daily.groupBy("user_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _SUMS if c != "lifetime_value"],
        F.sum("lifetime_value").cast(MONEY_SUM).alias("lifetime_value"),
        F.min(transaction_day).alias("first_transaction_date"),
        F.max(transaction_day).alias("last_transaction_date"),
        *[F.min(F.when(F.col(c) == 1, F.col("day"))).alias(c) for c in MILESTONES.values()],
        F.coalesce(F.max("has_physical_card"), F.lit(0)).alias("has_physical_card"),
        F.array_sort(F.collect_set(F.trunc(transaction_day, "month"))).alias("transaction_months"),
        F.array_sort(F.collect_set("day")).alias("active_days"),
    )


def merged_histories(before: DataFrame, added: DataFrame) -> DataFrame:
    """Histories of the users of both, as if gathered from all their rows at once."""
    sums = {c: F.sum(c).cast(MONEY_SUM if c == "lifetime_value" else "long") for c in _SUMS}
    firsts = {c: F.min(c) for c in _FIRSTS}
    lasts = {c: F.max(c) for c in _LASTS}
    days = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))) for c in _DAYS}
    both = before.unionByName(added).groupBy("user_id")
    return both.agg(*[value.alias(c) for c, value in {**sums, **firsts, **lasts, **days}.items()]).select(*before.columns)


def transaction_stats(histories: DataFrame) -> DataFrame:
    """Lifetime statistics of completed transactions, as the customer mart takes them."""
    return histories.select(
        "user_id",
        "total_transactions",
        "lifetime_value",
        "first_transaction_date",
        "last_transaction_date",
        F.size("transaction_months").alias("active_months"),
    )


def card_stats(histories: DataFrame) -> DataFrame:
    return histories.select("user_id", "total_cards", "has_physical_card")


def milestones(histories: DataFrame) -> DataFrame:
    return histories.select("user_id", *MILESTONES.values())


def activity_days(histories: DataFrame) -> DataFrame:
    """One row per user and active day."""
    return histories.select("user_id", F.explode("active_days").alias("activity_date"))
