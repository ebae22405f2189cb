"""Hand-worked expectations on the small edge-case tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixtures import AS_OF, USERS, edge_tables

from ledgerlens.operators import quality, reports
from ledgerlens.plans.models import BankModels

JAN = dt.date(2024, 1, 1)
FEB = dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def models(spark):
    return BankModels(edge_tables(spark), AS_OF)


def by_cohort(df):
    return {(r["signup_month"], r["country"], r["plan_type"]): r for r in df.collect()}


def test_staging_keeps_sub_cent_and_drops_bad_rows(models):
    assert models.stg_users.count() == 5
    tx = {r["transaction_id"]: r for r in models.stg_transactions.collect()}
    assert sorted(tx) == ["t1", "t2", "t3", "t4", "t5", "t7", "t8"]
    assert tx["t5"]["amount"] == Decimal("0.00")
    assert tx["t1"]["currency"] == "EUR" and tx["t1"]["transaction_type"] == "payment"
    assert tx["t3"]["is_completed"] == 0 and tx["t1"]["is_completed"] == 1
    assert models.stg_app_events.count() == 8
    assert models.stg_cards.count() == 3


def test_activity_keeps_unknown_user_days_apart(models):
    rows = models.int_user_activity.collect()
    assert len(rows) == 10
    unknown = [r for r in rows if r["user_id"] is None]
    assert len(unknown) == 2
    assert {(r["n_events"], r["n_transactions"]) for r in unknown} == {(1, 0), (0, 1)}


def test_transaction_fact_takes_the_users_country(models):
    fact = {r["transaction_id"]: r for r in models.fct_transactions.collect()}
    assert len(fact) == 7
    assert fact["t1"]["country"] == "de"
    assert fact["t7"]["country"] is None and fact["t8"]["country"] is None


def test_retention_counts_exact_days(models):
    cohorts = by_cohort(models.fct_retention)
    jan = cohorts[(JAN, "de", "free")]
    assert (jan["cohort_size"], jan["retained_d1"], jan["retained_d7"], jan["retained_d30"]) == (3, 2, 1, 1)
    assert (jan["retention_rate_d1"], jan["retention_rate_d7"], jan["retention_rate_d30"]) == (66.67, 33.33, 33.33)
    feb = cohorts[(FEB, "fr", "metal")]
    assert (feb["cohort_size"], feb["retained_d1"], feb["retained_d7"], feb["retained_d30"]) == (1, 0, 0, 1)
    assert feb["retention_rate_d30"] == 100.0


def test_churn_snapshot(models):
    cohorts = by_cohort(models.fct_churn)
    jan = cohorts[(JAN, "de", "free")]
    assert (jan["total_users"], jan["churned_users"], jan["churn_rate"]) == (3, 3, 100.0)
    feb = cohorts[(FEB, "fr", "metal")]
    assert (feb["total_users"], feb["churned_users"], feb["churn_rate"]) == (1, 0, 0.0)


def test_activation_funnel_steps_are_independent(models):
    cohorts = by_cohort(models.fct_activation_funnel)
    jan = cohorts[(JAN, "de", "free")]
    assert (jan["total_registered"], jan["total_kyc_verified"], jan["total_card_activated"], jan["total_fully_activated"]) == (
        4,
        3,
        2,
        2,
    )
    assert (jan["kyc_conversion_rate"], jan["card_activation_rate"], jan["full_activation_rate"]) == (75.0, 50.0, 50.0)
    assert jan["median_days_to_activate"] == 2.5
    feb = cohorts[(FEB, "fr", "metal")]
    assert (feb["total_registered"], feb["total_kyc_verified"], feb["total_card_activated"]) == (1, 1, 0)
    assert feb["median_days_to_activate"] is None


def test_customer_dimension(models):
    dim = {r["user_id"]: r for r in models.dim_users.collect()}
    u1 = dim["u1"]
    assert (u1["total_transactions"], u1["lifetime_value"], u1["avg_transaction_amount"]) == (2, Decimal("30.50"), 15.25)
    assert (u1["total_cards"], u1["has_physical_card"], u1["engagement_segment"], u1["days_since_last_tx"]) == (1, 0, "low", 80)
    assert dim["u2"]["days_since_last_tx"] == 30
    for u in ("u3", "u4"):
        assert (dim[u]["total_transactions"], dim[u]["lifetime_value"], dim[u]["engagement_segment"]) == (0, Decimal("0.00"), "dormant")
        assert dim[u]["days_since_last_tx"] is None
    u5 = dim["u5"]
    assert (u5["total_transactions"], u5["lifetime_value"], u5["total_cards"], u5["has_physical_card"]) == (1, Decimal("0.00"), 2, 1)
    assert u5["days_since_last_tx"] == 29


def test_dashboard_reports_default_slice(models):
    dim, fact = models.dim_users, models.fct_transactions
    assert reports.kpi_total_users(dim).first()["total_users"] == 5
    verified = reports.kpi_verified_users(dim).first()
    assert (verified["verified_users"], verified["verified_share"]) == (4, 80.0)
    assert reports.kpi_total_volume(fact).first()["total_volume"] == 36
    assert reports.kpi_avg_ltv(dim).first()["avg_ltv"] == 7.10
    kpis = reports.dashboard_kpis(dim, fact).first()
    assert tuple(kpis) == (5, 4, 80.0, 36, 7.10)
    totals = reports.funnel_totals(models.fct_activation_funnel).first()
    assert tuple(totals) == (5, 4, 2, 2)
    churn = {r["plan_type"]: r["churn_rate"] for r in reports.churn_by_plan(models.fct_churn).collect()}
    assert churn == {"free": 100.0, "metal": 0.0}
    segments = {r["engagement_segment"]: r["users"] for r in reports.engagement_distribution(dim).collect()}
    assert segments == {"low": 3, "dormant": 2}
    monthly = [(r["month"], r["n_transactions"], r["volume"]) for r in reports.monthly_volume(fact).collect()]
    assert monthly == [(JAN, 2, Decimal("30.50")), (dt.date(2024, 3, 1), 2, Decimal("5.00"))]
    stages = reports.funnel_stages(models.fct_activation_funnel).collect()
    assert [r["stage"] for r in stages] == ["Registered", "KYC Verified", "Card Activated", "First Transfer"]
    assert [r["pct_of_initial"] for r in stages] == [100.0, 80.0, 40.0, 40.0]


def test_empty_slice(models):
    dim, fact = models.dim_users, models.fct_transactions
    assert tuple(reports.dashboard_kpis(dim, fact, plans=[], countries=["de"]).first()) == (0, 0, 0.0, 0, 0.0)
    assert tuple(reports.funnel_totals(models.fct_activation_funnel, plans=[]).first()) == (None, None, None, None)
    assert reports.churn_by_plan(models.fct_churn, countries=[]).count() == 0
    assert reports.monthly_volume(fact, plans=[]).count() == 0


def test_exactly_three_checks_fail(models):
    relations = {**models.staged(), "dim_users": models.dim_users, "fct_transactions": models.fct_transactions}
    verdicts = quality.run_quality_checks(relations).collect()
    assert len(verdicts) == 24
    failed = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in verdicts if not r["passed"]}
    assert failed == {
        ("stg_transactions", "user_id", "not_null"): 1,
        ("stg_app_events", "user_id", "not_null"): 1,
        ("stg_transactions", "user_id", "relationships"): 1,
    }
    with pytest.raises(quality.QualityCheckFailed):
        quality.assert_checks_pass(quality.run_quality_checks(relations))


def test_repeated_user_row(spark):
    models = BankModels(edge_tables(spark, users=USERS + [USERS[0]]), AS_OF)
    relations = {**models.staged(), "dim_users": models.dim_users, "fct_transactions": models.fct_transactions}
    unique = {(r["model"], r["value"]) for r in quality.unique_violations(relations).collect()}
    assert {("stg_users", "u1"), ("dim_users", "u1"), ("fct_transactions", "t1")} <= unique
    assert models.fct_transactions.count() == 10
    jan = by_cohort(models.fct_retention)[(JAN, "de", "free")]
    assert (jan["cohort_size"], jan["retained_d1"]) == (3, 2)
    funnel = by_cohort(models.fct_activation_funnel)[(JAN, "de", "free")]
    assert funnel["total_registered"] == 4 and funnel["median_days_to_activate"] == 1.0


def test_rounding_on_binary_value(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.expressions import percent

    row = spark.range(1).select(percent(F.lit(23), F.lit(4000)).alias("p"), percent(F.lit(1), F.lit(0)).alias("z")).first()
    assert row["p"] == 0.57 and row["z"] is None


def test_unweighted_churn_mean(spark):
    churn = spark.createDataFrame(
        [(FEB, "de", "free", 1, 1, 100.0), (JAN, "de", "free", 3, 0, 0.0)],
        "signup_month date, country string, plan_type string, total_users long, churned_users long, churn_rate double",
    )
    assert reports.churn_by_plan(churn).first()["churn_rate"] == 50.0


def test_engagement_bands(spark):
    from pyspark.sql import functions as F

    from ledgerlens.functions.expressions import engagement_segment

    df = spark.createDataFrame([(n,) for n in (0, 1, 4, 5, 19, 20)], "n long")
    assert [r[0] for r in df.orderBy("n").select(engagement_segment(F.col("n"))).collect()] == [
        "dormant",
        "low",
        "low",
        "medium",
        "medium",
        "high",
    ]
