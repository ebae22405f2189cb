"""Synthetic raw tables for load tests, generated by Spark at any size.

The tables follow the shape of the bank's exports: users with weighted
categories, 1 to 300 transactions per verified user, onboarding and later app
events, one or two cards.  Every random draw is a hash of the seed, the row's
key and the field name, so the same rows come out at any partitioning and on
any cluster, and child rows are generated next to their parent with
``posexplode`` (no global counters, no driver-side loops).  The output is
clean by construction, so all declared quality assertions pass on it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.raw import RawTables

# Category weights of the generated users and transactions.
COUNTRY_WEIGHTS = (("DE", 0.40), ("AT", 0.12), ("ES", 0.12), ("FR", 0.10), ("IT", 0.08), ("NL", 0.07), ("BE", 0.06), ("PT", 0.05))
DEVICE_WEIGHTS = (("ios", 0.5), ("android", 0.5))
KYC_WEIGHTS = (("verified", 0.88), ("pending", 0.08), ("failed", 0.04))
PLAN_WEIGHTS = (("free", 0.65), ("smart", 0.25), ("metal", 0.10))
AGE_WEIGHTS = (("18-24", 0.25), ("25-34", 0.40), ("35-44", 0.22), ("45+", 0.13))
TYPE_WEIGHTS = (("payment", 0.60), ("transfer", 0.30), ("atm", 0.10))
STATUS_WEIGHTS = (("completed", 0.92), ("failed", 0.05), ("pending", 0.03))
MERCHANT_CATEGORIES = (
    "groceries",
    "restaurants",
    "transport",
    "entertainment",
    "shopping",
    "travel",
    "health",
    "utilities",
    "other",
)
LATER_EVENT_WEIGHTS = (
    ("first_transfer", 0.35),
    ("notification_clicked", 0.30),
    ("settings_changed", 0.20),
    ("support_opened", 0.15),
)
CARD_STATUS_WEIGHTS = (("active", 0.85), ("blocked", 0.10), ("cancelled", 0.05))

# Time span: signups up to SIGNUP_END, activity up to ACTIVITY_END.
START = dt.date(2023, 1, 1)
SIGNUP_END = dt.date(2024, 12, 1)
ACTIVITY_END = dt.date(2024, 12, 31)

# Transactions per verified user: negative binomial (5 successes, p = 0.15), kept within 1..300.
TX_COUNT_SUCCESSES = 5
TX_COUNT_P = 0.15
TX_COUNT_MAX = 300
# Later app events per user: Poisson with mean 15.
LATER_EVENTS_MEAN = 15.0
LATER_EVENTS_MAX = 80

_TWO_53 = float(2**53)


def uniform(seed: int, key: Column, field: str) -> Column:
    """A deterministic draw in [0, 1) from the seed, a row key and a field name."""
    h = F.xxhash64(F.lit(seed), key, F.lit(field))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def weighted_choice(u: Column, weights) -> Column:
    """The category whose cumulative weight first exceeds ``u``."""
    total = sum(w for _, w in weights)
    expr = None
    cumulative = 0.0
    for value, weight in weights[:-1]:
        cumulative += weight / total
        expr = (F.when(u < F.lit(cumulative), F.lit(value)) if expr is None else expr.when(u < F.lit(cumulative), F.lit(value)))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high] from a uniform draw."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def _cdf(pmf) -> list[float]:
    total, out = 0.0, []
    for p in pmf:
        total += p
        out.append(total)
    return out


def negative_binomial_cdf(successes: int, p: float, max_count: int) -> list[float]:
    """P(failures <= k) for k = 0..max_count."""
    pmf = [math.comb(k + successes - 1, k) * (p**successes) * ((1 - p) ** k) for k in range(max_count + 1)]
    return _cdf(pmf)


def poisson_cdf(mean: float, max_count: int) -> list[float]:
    pmf = [math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(max_count + 1)]
    return _cdf(pmf)


def draw_count(u: Column, cdf: list[float]) -> Column:
    """Inverse-CDF draw: the number of CDF entries strictly below ``u``."""
    table = F.array(*[F.lit(float(c)) for c in cdf])
    return F.size(F.filter(table, lambda c: c < u)).cast("int")


def _date_between(u: Column, start: Column, end: Column) -> Column:
    days = F.datediff(end, start)
    return F.date_add(start, F.floor(u * (days + 1)).cast("int"))


def _at_midnight(day: Column) -> Column:
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))


def synth_users(spark: SparkSession, n: int = 5000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` users with a uniform signup day and weighted categories."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    key = F.col("id")
    signup = _date_between(uniform(seed, key, "signup"), F.lit(START), F.lit(SIGNUP_END))
    user_id = F.format_string("u_%05d", key + 1)
    return ids.select(
        user_id.alias("user_id"),
        _at_midnight(signup).alias("created_at"),
        weighted_choice(uniform(seed, key, "country"), COUNTRY_WEIGHTS).alias("country"),
        weighted_choice(uniform(seed, key, "device"), DEVICE_WEIGHTS).alias("device_type"),
        weighted_choice(uniform(seed, key, "kyc"), KYC_WEIGHTS).alias("kyc_status"),
        weighted_choice(uniform(seed, key, "plan"), PLAN_WEIGHTS).alias("plan_type"),
        F.concat(user_id, F.lit("@example.com")).alias("email"),
        weighted_choice(uniform(seed, key, "age"), AGE_WEIGHTS).alias("age_bucket"),
    )


def load_test_users(users: DataFrame) -> DataFrame:
    """Given users for whom activity can be invented: each verified user once, in the form of the raw table."""
    staged_code = {c: F.lower(c).alias(c) for c in ("kyc_status", "plan_type", "device_type")}
    verified = users.select("user_id", "created_at", "country", *staged_code.values()).filter(
        F.col("user_id").isNotNull() & (F.col("kyc_status") == "verified") & (F.col("created_at").cast("date") <= F.lit(ACTIVITY_END))
    )
    fields = ("created_at", "country", *staged_code)
    return verified.groupBy("user_id").agg(F.min(F.struct(*fields)).alias("u")).select("user_id", "u.*")


def _children(parents: DataFrame, count: Column, name: str = "pos") -> DataFrame:
    """One row per parent and position 0..count-1 (no rows for a count of 0)."""
    return parents.select("*", F.posexplode(F.array_repeat(F.lit(0), count)).alias(name, "_unused")).drop("_unused")


def synth_transactions(users: DataFrame, seed: int = 42) -> DataFrame:
    """1 to 300 transactions per verified user; amounts depend on the transaction type."""
    verified = users.filter(F.col("kyc_status") == "verified").select(
        "user_id", F.col("created_at").cast("date").alias("signup"), "country"
    )
    cdf = negative_binomial_cdf(TX_COUNT_SUCCESSES, TX_COUNT_P, TX_COUNT_MAX)
    count = F.greatest(F.lit(1), F.least(F.lit(TX_COUNT_MAX), draw_count(uniform(seed, F.col("user_id"), "n_tx"), cdf)))
    rows = _children(verified, count)
    key = F.concat_ws("/", F.col("user_id"), F.col("pos").cast("string"))
    tx_type = weighted_choice(uniform(seed, key, "type"), TYPE_WEIGHTS)
    u1 = F.greatest(uniform(seed, key, "amount1"), F.lit(1e-12))
    u2 = uniform(seed, key, "amount2")
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    amount = (
        F.when(tx_type == "atm", F.lit(20.0) + uniform(seed, key, "atm") * F.lit(480.0))
        .when(tx_type == "transfer", F.lit(10.0) + uniform(seed, key, "transfer") * F.lit(1990.0))
        .otherwise(F.least(F.exp(F.lit(3.5) + normal), F.lit(5000.0)))
    )
    category = F.element_at(
        F.array(*[F.lit(c) for c in MERCHANT_CATEGORIES]), uniform_int(uniform(seed, key, "category"), 1, len(MERCHANT_CATEGORIES))
    )
    day = _date_between(uniform(seed, key, "day"), F.col("signup"), F.lit(ACTIVITY_END))
    typed = rows.withColumn("type", tx_type)
    return typed.select(
        F.format_string("tx_%s_%03d", "user_id", "pos").alias("transaction_id"),
        "user_id",
        _at_midnight(day).alias("created_at"),
        F.round(amount, 2).alias("amount"),
        F.lit("EUR").alias("currency"),
        "type",
        F.when(F.col("type") == "payment", category).alias("merchant_category"),
        weighted_choice(uniform(seed, key, "status"), STATUS_WEIGHTS).alias("status"),
        "country",
    )


def synth_app_events(users: DataFrame, seed: int = 42) -> DataFrame:
    """Onboarding events for every user, a transfer for verified users, then Poisson(15) later events."""
    base = users.select("user_id", F.col("created_at").cast("date").alias("signup"), "device_type", "kyc_status")
    onboarding = _children(base, F.lit(2)).withColumn(
        "event_type", F.when(F.col("pos") == 0, F.lit("app_open")).otherwise(F.lit("card_activated"))
    )
    onboarding = onboarding.withColumn(
        "day", F.date_add("signup", uniform_int(uniform(seed, F.concat_ws("/", "user_id", F.lit("on"), "pos"), "lag"), 0, 3))
    )
    transfer = (
        base.filter(F.col("kyc_status") == "verified")
        .withColumn("pos", F.lit(2))
        .withColumn("event_type", F.lit("first_transfer"))
        .withColumn("day", F.date_add("signup", uniform_int(uniform(seed, F.col("user_id"), "transfer_lag"), 1, 7)))
    )
    cdf = poisson_cdf(LATER_EVENTS_MEAN, LATER_EVENTS_MAX)
    later = _children(base, draw_count(uniform(seed, F.col("user_id"), "n_events"), cdf), "later_pos")
    later_key = F.concat_ws("/", "user_id", F.lit("later"), "later_pos")
    later = later.select(
        "user_id",
        "signup",
        "device_type",
        "kyc_status",
        (F.col("later_pos") + 3).alias("pos"),
        weighted_choice(uniform(seed, later_key, "type"), LATER_EVENT_WEIGHTS).alias("event_type"),
        _date_between(uniform(seed, later_key, "day"), F.col("signup"), F.lit(ACTIVITY_END)).alias("day"),
    )
    events = onboarding.unionByName(transfer).unionByName(later)
    return events.select(
        F.format_string("ev_%s_%04d", "user_id", "pos").alias("event_id"),
        "user_id",
        _at_midnight(F.col("day")).alias("created_at"),
        "event_type",
        F.col("device_type").alias("platform"),
    )


def synth_cards(users: DataFrame, seed: int = 42) -> DataFrame:
    """One virtual card per user; paying users get a physical second card half of the time."""
    base = users.select("user_id", F.col("created_at").cast("date").alias("signup"), "plan_type")
    second = (F.col("plan_type") != "free") & (uniform(seed, F.col("user_id"), "second_card") < F.lit(0.5))
    rows = _children(base, F.when(second, F.lit(2)).otherwise(F.lit(1)))
    key = F.concat_ws("/", "user_id", "pos")
    return rows.select(
        F.format_string("card_%s_%d", "user_id", "pos").alias("card_id"),
        "user_id",
        _at_midnight(F.date_add("signup", uniform_int(uniform(seed, key, "issue_lag"), 0, 5))).alias("created_at"),
        F.when(F.col("pos") == 0, F.lit("virtual")).otherwise(F.lit("physical")).alias("card_type"),
        weighted_choice(uniform(seed, key, "status"), CARD_STATUS_WEIGHTS).alias("status"),
        "plan_type",
    )


def synth_raw_tables(spark: SparkSession, n_users: int = 5000, seed: int = 42, partitions: int | None = None) -> RawTables:
    """All four synthetic raw tables for ``n_users`` users."""
    users = synth_users(spark, n_users, seed, partitions)
    return RawTables(
        users=users,
        transactions=synth_transactions(users, seed),
        events=synth_app_events(users, seed),
        cards=synth_cards(users, seed),
    )
