"""Plan shapes: filters reach the scan, no Python UDFs, no cartesian products, no row copies for distinct counts."""

from __future__ import annotations

import tempfile

import pytest

from ledgerlens.operators import reports
from ledgerlens.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "fct_retention",
        "fct_churn",
        "fct_activation_funnel",
        "dim_users",
        "int_user_activity",
        "app_sessions",
        "rolling_7day_active_users",
        "user_ltv_rank",
        "pareto_volume_share",
        "volume_rollup",
        "run_quality_checks",
    ],
)
def test_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["fct_retention", "fct_churn", "fct_activation_funnel"])
def test_cohort_distinct_counts_without_expand(spark, small_dir, name):
    assert "Expand" not in plan_of(getattr(jobs, name)(spark, small_dir))


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(jobs.stg_transactions(spark, small_dir))
        assert "IsNotNull(transaction_id)" in plan and "GreaterThan(amount,0.0)" in plan
        plan = plan_of(jobs.kpi_total_users(spark, small_dir))
        assert "ReadSchema: struct<user_id:string,country:string,plan_type:string>" in plan
        stored = tempfile.mkdtemp(prefix="ledgerlens-plan-") + "/dim_users"
        jobs.dim_users(spark, small_dir).write.parquet(stored)
        plan = plan_of(reports.kpi_total_users(spark.read.parquet(stored)))
        assert "In(plan_type, [free,metal,smart])" in plan and "In(country, [at,de,es,fr])" in plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_top_users_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.top_users_by_lifetime_value(spark, small_dir))
    assert "WindowGroupLimit" in plan
