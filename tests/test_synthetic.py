"""Synthetic load-test tables: shapes, shares, partition independence, clean by construction."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quality
from ledgerlens.plans.models import BankModels
from ledgerlens.plans.warehouse import Warehouse, generate_load_test_data
from ledgerlens.sources import synthetic
from ledgerlens.sources.raw import load_raw_tables_from


@pytest.fixture(scope="module")
def tables(spark):
    return synthetic.synth_raw_tables(spark, n_users=2000, seed=7)


def _shares(df, column):
    total = df.count()
    return {r[column]: r["count"] / total for r in df.groupBy(column).count().collect()}


def test_users_follow_the_category_weights(tables):
    users = tables.users
    assert users.count() == 2000
    assert users.select("user_id").distinct().count() == 2000
    for column, weights in (
        ("country", synthetic.COUNTRY_WEIGHTS),
        ("kyc_status", synthetic.KYC_WEIGHTS),
        ("plan_type", synthetic.PLAN_WEIGHTS),
    ):
        shares = _shares(users, column)
        for value, weight in weights:
            assert abs(shares.get(value, 0.0) - weight) < 0.04, (column, value)
    bounds = users.agg(F.min("created_at"), F.max("created_at")).first()
    assert str(bounds[0]) >= "2023-01-01" and str(bounds[1]) <= "2024-12-01 00:00:00"


def test_children_belong_to_their_parents(tables):
    tx = tables.transactions
    verified = tables.users.filter(F.col("kyc_status") == "verified")
    per_user = tx.groupBy("user_id").count()
    stats = per_user.agg(F.min("count"), F.max("count"), F.avg("count")).first()
    assert stats[0] >= 1 and stats[1] <= synthetic.TX_COUNT_MAX
    assert 24 <= stats[2] <= 33
    assert per_user.count() == verified.count()
    assert tx.join(verified, "user_id", "left_anti").count() == 0
    assert tx.filter((F.col("type") == "payment") != F.col("merchant_category").isNotNull()).count() == 0
    events = tables.events
    assert events.filter(F.col("event_type") == "app_open").count() == 2000
    assert events.filter(F.col("event_type") == "card_activated").count() == 2000
    later = events.count() - 4000 - verified.count()
    assert 13 * 2000 <= later <= 17 * 2000
    cards = tables.cards
    free = tables.users.filter(F.col("plan_type") == "free").select("user_id")
    assert cards.join(free, "user_id").groupBy("user_id").count().filter("count > 1").count() == 0


def test_rows_do_not_depend_on_partitioning(spark):
    a = synthetic.synth_raw_tables(spark, n_users=300, seed=3, partitions=1)
    b = synthetic.synth_raw_tables(spark, n_users=300, seed=3, partitions=7)
    for left, right in ((a.users, b.users), (a.transactions, b.transactions), (a.events, b.events), (a.cards, b.cards)):
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_all_declared_checks_pass_on_synthetic_tables(tables):
    models = BankModels(tables)
    relations = {**models.staged(), "dim_users": models.dim_users, "fct_transactions": models.fct_transactions}
    quality.assert_checks_pass(quality.run_quality_checks(relations))


def test_activity_invented_for_given_users(spark, medium_dir):
    raw = load_raw_tables_from(spark, medium_dir)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlens-wh-"))
    rows = generate_load_test_data(wh, raw.users, seed=5)
    verified = BankModels(raw).stg_users.filter("kyc_status = 'verified' AND signup_date IS NOT NULL")
    counts = rows.groupBy("user_id").count()
    assert counts.join(verified, "user_id", "left_anti").isEmpty() and verified.join(counts, "user_id", "left_anti").isEmpty()
    total, ids, low, mean = rows.agg(
        F.count("transaction_id"), F.count_distinct("transaction_id"), F.min("amount"), F.count(F.lit(1)) / F.count_distinct("user_id")
    ).first()
    assert total == ids == rows.count() and low > 0 and abs(mean - 28.3) < 2
    median = rows.filter("type = 'payment'").agg(F.median("amount")).first()[0]
    assert abs(median / 33.12 - 1) < 0.05
    assert rows.exceptAll(generate_load_test_data(wh, raw.users.repartition(3), seed=5)).isEmpty()
    assert wh.table("load_test", "cards").join(counts, "user_id", "left_anti").isEmpty()
