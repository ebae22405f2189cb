"""A user holding most transactions: the transaction fact's join is split across tasks, results unchanged."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import models, staging
from ledgerlens.sources.schemas import TRANSACTIONS_SCHEMA, USERS_SCHEMA

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_settings(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def busy_tables(spark):
    # Made-up rows: one busy user with 20,000 transactions, 200 others with 5 each.
    start = dt.datetime(2024, 1, 1)
    users = [(f"u_{i:04d}", start, "de", "ios", "verified", "free", None, "25-34") for i in range(201)]
    tx = [(f"tx_busy_{k}", "u_0000", start, 10.0, "EUR", "payment", "other", "completed", "DE") for k in range(20000)]
    tx += [(f"tx_{i}_{k}", f"u_{i:04d}", start, 5.0, "EUR", "atm", None, "completed", "DE") for i in range(1, 201) for k in range(5)]
    staged_users = staging.stg_users(spark.createDataFrame(users, USERS_SCHEMA))
    staged_tx = staging.stg_transactions(spark.createDataFrame(tx, TRANSACTIONS_SCHEMA).repartition(16))
    return staged_tx, staged_users


def assert_split(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_busy_user_is_split_when_amounts_are_scored(spark, skew_settings):
    scores = models.transaction_anomaly_scores(*busy_tables(spark))
    rows = scores.collect()
    assert len(rows) == 21000 and not any(row.is_anomaly for row in rows)
    assert_split(scores)
