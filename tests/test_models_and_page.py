"""Queries with no fixed output, checked by planted cases, held-out error, a fixed point and a round trip."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from fixtures import AS_OF, edge_tables
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.operators import models as learned
from ledgerlens.operators import reports, staging
from ledgerlens.plans.models import BankModels
from ledgerlens.sources.schemas import TRANSACTIONS_SCHEMA, USERS_SCHEMA


def test_planted_outlier_is_flagged(spark):
    # Made-up rows: a steady payer with one far larger payment, and a user with too little history.
    start = dt.datetime(2024, 1, 1)
    users = [("u_a", start, "de", "ios", "verified", "free", None, "25-34"), ("u_b", start, "de", "ios", "verified", "free", None, "25-34")]
    tx = [(f"t{k}", "u_a", start + dt.timedelta(days=k), 10.0 + (k % 5), "EUR", "payment", "other", "completed", "DE") for k in range(30)]
    tx.append(("t_big", "u_a", start + dt.timedelta(days=40), 9000.0, "EUR", "payment", "other", "completed", "DE"))
    tx.append(("t_new", "u_b", start, 12.0, "EUR", "payment", "other", "completed", "DE"))
    scores = learned.transaction_anomaly_scores(
        staging.stg_transactions(spark.createDataFrame(tx, TRANSACTIONS_SCHEMA)),
        staging.stg_users(spark.createDataFrame(users, USERS_SCHEMA)),
    )
    rows = {r["transaction_id"]: r for r in scores.collect()}
    assert len(rows) == 32
    assert rows["t_big"]["is_anomaly"] and rows["t_big"]["baseline"] == "user"
    assert not any(rows[f"t{k}"]["is_anomaly"] for k in range(30))
    assert rows["t_new"]["baseline"] == "plan"
    assert all(r["anomaly_score"] >= 0 for r in rows.values())


def test_scores_change_little_with_one_more_transaction(spark):
    # Made-up rows: users of one plan with other habits, and one whose history grows from 1 to 12 equal amounts.
    start = dt.datetime(2024, 1, 1)
    users = [(f"u{i}", start, "de", "ios", "verified", "free", None, "25-34") for i in range(40)]
    tx = [(f"t{i}-{k}", f"u{i}", start, 20.0 + i + k, "EUR", "atm", None, "completed", "DE") for i in range(20) for k in range(9)]
    tx += [(f"n{i}-{k}", f"u{20 + i}", start, 400.0, "EUR", "atm", None, "completed", "DE") for i in range(12) for k in range(i + 1)]
    tx.append(("none", None, start, 9.0, "EUR", "atm", None, "completed", "DE"))
    rows = learned.transaction_anomaly_scores(
        staging.stg_transactions(spark.createDataFrame(tx, TRANSACTIONS_SCHEMA)), staging.stg_users(spark.createDataFrame(users, USERS_SCHEMA))
    ).collect()
    usual = {r.transaction_id: r.typical_amount for r in rows}
    assert len(usual) == len(tx) and all(r.anomaly_score is not None for r in rows)
    growing = [usual[f"n{i}-0"] for i in range(12)]
    assert growing == sorted(growing) and max(b / a for a, b in zip(growing, growing[1:])) < 1.6


def test_forecast_beats_a_zero_forecast_on_later_data(spark, medium_dir):
    bank = BankModels.from_dir(spark, medium_dir)
    forecast = learned.ltv_forecast(bank.stg_users, bank.stg_transactions, bank.int_user_activity, "2024-10-02")
    assert forecast.filter(F.col("forecast_volume") < 0).count() == 0
    error = learned.forecast_error(forecast).first()
    assert error["mae"] < error["mae_of_zero_forecast"]


def test_clusters_are_a_fixed_point_of_nearest_centre(spark, small_dir):
    bank = BankModels.from_dir(spark, small_dir)
    features = learned.user_behaviour_features(bank.dim_users, bank.int_user_activity)
    model = learned.fit_user_clusters(features, k=3)
    centres = [list(c) for c in model.stages[-1].clusterCenters()]
    scaled = model.transform(features).select("user_id", "cluster", "features").collect()
    for row in scaled:
        point = list(row["features"])
        distances = [math.dist(point, c) for c in centres]
        assert distances[row["cluster"]] <= min(distances) + 1e-9


def test_dashboard_page_panels_equal_the_reports(spark):
    models = BankModels(edge_tables(spark), AS_OF)
    page = reports.dashboard_page(
        models.dim_users, models.fct_transactions, models.fct_retention, models.fct_churn, models.fct_activation_funnel
    )
    panels: dict[str, list] = {}
    for r in page.orderBy("panel", "row_number").collect():
        panels.setdefault(r["panel"], []).append(json.loads(r["payload"]))
    assert set(panels) == {"kpis", "retention_trend", "funnel_stages", "churn_by_plan", "engagement_distribution", "monthly_volume"}
    kpis = reports.dashboard_kpis(models.dim_users, models.fct_transactions).first().asDict()
    assert panels["kpis"] == [kpis]
    stages = [r.asDict() for r in reports.funnel_stages(models.fct_activation_funnel).orderBy("stage_order").collect()]
    assert panels["funnel_stages"] == stages
    monthly = reports.monthly_volume(models.fct_transactions).collect()
    assert [(p["month"], p["n_transactions"]) for p in panels["monthly_volume"]] == [
        (r["month"].isoformat(), r["n_transactions"]) for r in monthly
    ]


def test_forecast_covers_every_user_from_the_end_of_the_data(spark, small_dir):
    users = jobs.stg_users(spark, small_dir).select("user_id").distinct()
    forecast = jobs.ltv_forecast(spark, small_dir)
    assert forecast.select("user_id").exceptAll(users).isEmpty() and users.exceptAll(forecast.select("user_id")).isEmpty()
    assert forecast.filter("forecast_volume IS NULL OR actual_volume IS NOT NULL OR forecast_from <> '2025-01-01'").isEmpty()


def test_clusters_that_do_not_settle_fail(spark):
    rows = [(f"u{i}", *[float((i * (j + 3)) % 17) for j in range(len(learned.CLUSTER_FEATURES))]) for i in range(60)]
    features = spark.createDataFrame(rows, ["user_id", *learned.CLUSTER_FEATURES])
    with pytest.raises(RuntimeError):
        learned.fit_user_clusters(features, max_iter=1)
    fitted = learned.fit_user_clusters(features)
    assert learned.assign_clusters(fitted, features).count() == 60
