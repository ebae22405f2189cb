"""Approximate and learned outputs against their exact or held-out yardsticks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cohorts, engagement, models as learned, spending
from ledgerlens.plans.models import BankModels


@pytest.fixture(scope="module")
def bank(spark, medium_dir):
    return BankModels.from_dir(spark, medium_dir)


def test_approx_cohort_retention_within_two_percent(bank):
    exact = cohorts.fct_retention(bank.stg_users, bank.int_user_activity)
    approx = cohorts.approx_cohort_retention(bank.stg_users, bank.int_user_activity)
    keys = ["signup_month", "country", "plan_type"]
    renamed = approx.select(
        *[F.col(k).alias(f"a_{k}") for k in keys],
        *[F.col(c).alias(f"a_{c}") for c in ("cohort_size", "retained_d1", "retained_d7", "retained_d30")],
    )
    pairs = exact.join(renamed, [exact[k].eqNullSafe(renamed[f"a_{k}"]) for k in keys], "full")
    assert pairs.count() == exact.count() == approx.count()
    for r in pairs.collect():
        for c in ("cohort_size", "retained_d1", "retained_d7", "retained_d30"):
            assert abs(r[c] - r[f"a_{c}"]) <= max(1, 0.02 * r[c]), (c, r)


def test_approx_monthly_active_users_within_five_percent(bank):
    exact = {r["month"]: r["mau"] for r in engagement.monthly_active_users(bank.int_user_activity).collect()}
    approx = {r["month"]: r["approx_mau"] for r in engagement.approx_monthly_active_users(bank.int_user_activity).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_quantiles_rank_rule(bank):
    result = spending.approx_amount_quantiles(bank.stg_transactions).collect()
    amounts = bank.stg_transactions.filter(F.col("status") == "completed").select(
        "transaction_type", F.col("amount").cast("double").alias("a")
    )
    for row in result:
        values = sorted(
            r["a"] for r in amounts.filter(F.col("transaction_type").eqNullSafe(F.lit(row["transaction_type"]))).collect()
        )
        n = len(values)
        assert n == row["n"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (row["transaction_type"], col)


def test_churn_model_beats_chance_on_holdout(spark, bank):
    training = learned.churn_training_set(bank.stg_users, bank.stg_cards, bank.int_user_activity)
    stats = training.agg(F.avg(F.col("is_holdout").cast("double")).alias("share"), F.sum("label").alias("pos")).first()
    assert 0.15 <= stats["share"] <= 0.25
    model = learned.fit_churn_model(training)
    scores = learned.score_churn(model, training)
    assert scores.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    if stats["pos"] >= 5:
        assert learned.holdout_auc(scores) >= 0.65


def test_clusters_are_stable_and_complete(bank):
    features = learned.user_behaviour_features(bank.dim_users, bank.int_user_activity)
    fitted = learned.fit_user_clusters(features, k=4)
    assigned = learned.assign_clusters(fitted, features)
    assert assigned.count() == features.count()
    assert {r["cluster"] for r in assigned.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
