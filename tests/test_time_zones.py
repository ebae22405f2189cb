"""Raw times have no zone, so results don't depend on the session's: here across a change to summer time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import hour_start, utc_hour, utc_instant, wall_seconds
from ledgerlens.operators import quality, spending

BEFORE, AFTER = dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 31, 12)


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gaps_and_minutes(spark, zone):
    rows = [("t1", "u", BEFORE, 5, "completed"), ("t2", "u", AFTER, 5, "completed")]
    schema = "transaction_id string, user_id string, created_at timestamp_ntz, amount decimal(18,2), status string"
    transactions = spark.createDataFrame([(a, b, c, Decimal(d), e) for a, b, c, d, e in rows], schema)
    transactions = transactions.withColumn("is_completed", F.lit(True))
    gaps = spending.inter_transaction_gaps(transactions).first()
    assert [value for value in gaps if isinstance(value, float)] == [1.0, 1.0]
    users = spark.createDataFrame([("u", AFTER)], "user_id string, created_at timestamp_ntz")
    events = transactions.select(F.lit("e").alias("event_id"), "user_id", "created_at")
    cards = events.withColumnRenamed("event_id", "card_id").limit(0)
    early = quality.activity_before_signup(users, events, transactions, cards).collect()
    assert {row["minutes_before"] for row in early} == {1440}


def test_hours_that_some_clocks_skip(spark, zone):
    time = dt.datetime(2024, 3, 31, 2, 30, 15, 250_000)
    df = spark.createDataFrame([(time,)], "t timestamp_ntz").select(
        hour_start(F.col("t")), utc_hour(utc_instant(F.col("t"))), wall_seconds(F.col("t")) % 3600
    )
    hour = dt.datetime(2024, 3, 31, 2)
    row = df.first()
    assert (row[0], row[1], float(row[2])) == (hour, hour, 1815.25)
