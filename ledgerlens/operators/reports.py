"""Dashboard reports over the marts, each for a plan and country slice.

Every report first applies the slice (plan and country exactly in the lists;
NULL and an empty list match nothing), then aggregates.  Results are small:
one row, or one row per month, plan, country or segment.  Means of rates are
unweighted (a cohort of one weighs as much as a cohort of a thousand) and are
taken as an exact decimal sum divided by the count, so they do not depend on
the order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import DEFAULT_COUNTRIES, DEFAULT_PLANS, MONEY_SUM, in_slice


def slice_by(df: DataFrame, plans: Sequence[str] = DEFAULT_PLANS, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Rows whose plan_type and country are exactly in the lists."""
    return df.filter(in_slice(plans, countries))


def _rate_sum(rate: str) -> Column:
    """Exact sum of a two-decimal rate column."""
    return F.sum(F.col(rate).cast("decimal(12,2)"))


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """total / count for a non-negative two-decimal total, rounded half up to cents, as a double.

    Works on whole cents with integer division, so the rounding is exact
    rather than the rounding of a rounded quotient.
    """
    cents = (total * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    rounded = F.call_function("div", cents * F.lit(2) + n, n * F.lit(2))
    return F.when(count > 0, rounded.cast("double") / F.lit(100.0))


def kpi_total_users(customers: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Number of slice rows of the customer dimension (repeated user rows included)."""
    return slice_by(customers, plans, countries).agg(F.count(F.lit(1)).cast("long").alias("total_users"))


def _verified_columns(total: Column, verified: Column) -> list[Column]:
    share = F.bround(F.lit(100.0) * verified.cast("double") / F.greatest(total, F.lit(1)).cast("double"), 1)
    return [total.alias("total_users"), verified.alias("verified_users"), share.alias("verified_share")]


def kpi_verified_users(customers: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Identity-verified users of the slice and their share, to one decimal, ties to even."""
    counts = slice_by(customers, plans, countries).agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("kyc_status") == "verified").cast("long").alias("verified"),
    )
    return counts.select(*_verified_columns(F.col("total"), F.col("verified")))


def _whole_units(total: Column) -> Column:
    return F.coalesce(F.round(total, 0).cast("long"), F.lit(0).cast("long"))


def kpi_total_volume(transactions_fact: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Completed volume of the slice in whole currency units (currencies not converted)."""
    rows = slice_by(transactions_fact.filter(F.col("status") == "completed"), plans, countries)
    return rows.agg(_whole_units(F.sum("amount")).alias("total_volume"))


def _avg_ltv(total: Column, count: Column) -> Column:
    return F.coalesce(exact_mean_2dp(total, count), F.lit(0.0))


def kpi_avg_ltv(customers: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Mean lifetime value per slice row, dormant users included; 0.0 for an empty slice."""
    agg = slice_by(customers, plans, countries).agg(
        F.sum("lifetime_value").alias("total"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(_avg_ltv(F.col("total"), F.col("n")).alias("avg_ltv"))


def dashboard_kpis(
    customers: DataFrame, transactions_fact: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES
) -> DataFrame:
    """The four headline numbers in one row, from one aggregation over both sliced inputs."""
    people = slice_by(customers, plans, countries).select(
        F.lit(1).alias("is_user"),
        F.when(F.col("kyc_status") == "verified", 1).otherwise(0).alias("is_verified"),
        F.col("lifetime_value").cast(MONEY_SUM).alias("ltv"),
        F.lit(None).cast(MONEY_SUM).alias("amount"),
    )
    money = slice_by(transactions_fact.filter(F.col("status") == "completed"), plans, countries).select(
        F.lit(0).alias("is_user"),
        F.lit(0).alias("is_verified"),
        F.lit(None).cast(MONEY_SUM).alias("ltv"),
        F.col("amount").cast(MONEY_SUM).alias("amount"),
    )
    agg = people.unionByName(money).agg(
        F.coalesce(F.sum("is_user"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum("is_verified"), F.lit(0)).cast("long").alias("verified"),
        F.sum("amount").alias("volume"),
        F.sum("ltv").alias("ltv_total"),
    )
    return agg.select(
        *_verified_columns(F.col("total"), F.col("verified")),
        _whole_units(F.col("volume")).alias("total_volume"),
        _avg_ltv(F.col("ltv_total"), F.col("total")).alias("avg_ltv"),
    )


def _unweighted_mean(rate: str) -> Column:
    """Mean of a two-decimal rate over rows, NULLs skipped, as a double (not rounded)."""
    return _rate_sum(rate).cast("double") / F.count(rate).cast("double")


def retention_trend(retention: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Unweighted mean of cohort retention rates per signup month, ordered by month."""
    rows = slice_by(retention, plans, countries)
    trend = rows.groupBy(F.col("signup_month").alias("month")).agg(
        _unweighted_mean("retention_rate_d1").alias("D1"),
        _unweighted_mean("retention_rate_d7").alias("D7"),
        _unweighted_mean("retention_rate_d30").alias("D30"),
    )
    return trend.orderBy(F.asc_nulls_last("month"))


FUNNEL_TOTALS = {
    "Registered": "total_registered",
    "KYC_Verified": "total_kyc_verified",
    "Card_Activated": "total_card_activated",
    "First_Transfer": "total_fully_activated",
}

# Display names of the funnel stages, in stage order.
FUNNEL_STAGE_NAMES = ("Registered", "KYC Verified", "Card Activated", "First Transfer")


def funnel_totals(activation: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """One row of step totals summed over the slice's funnel cohorts (NULLs for an empty slice)."""
    rows = slice_by(activation, plans, countries)
    return rows.agg(*[F.sum(src).cast("long").alias(name) for name, src in FUNNEL_TOTALS.items()])


def funnel_stages(activation: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """The four funnel totals as ordered stages with their percent of the first stage."""
    totals = funnel_totals(activation, plans, countries)
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("stage_order"), F.lit(label).alias("stage"), F.col(column).alias("users"))
            for i, (label, column) in enumerate(zip(FUNNEL_STAGE_NAMES, FUNNEL_TOTALS))
        ]
    )
    exploded = totals.select(F.col("Registered").alias("initial"), F.inline(stages))
    return exploded.select(
        F.col("stage_order").cast("int").alias("stage_order"),
        "stage",
        F.col("users").cast("long").alias("users"),
        F.when(
            F.col("initial") != 0, F.lit(100.0) * F.col("users").cast("double") / F.col("initial").cast("double")
        ).alias("pct_of_initial"),
    )


def _churn_by(churn: DataFrame, key: str, plans, countries) -> DataFrame:
    rows = slice_by(churn, plans, countries)
    grouped = rows.groupBy(key).agg(_rate_sum("churn_rate").alias("total"), F.count("churn_rate").alias("n"))
    return grouped.select(key, exact_mean_2dp(F.col("total"), F.col("n")).alias("churn_rate")).orderBy(
        F.desc_nulls_last("churn_rate"), F.asc_nulls_last(key)
    )


def churn_by_plan(churn: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Unweighted mean of cohort churn rates per plan, to 2 decimals, highest first."""
    return _churn_by(churn, "plan_type", plans, countries)


def churn_by_country(churn: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Unweighted mean of cohort churn rates per country, to 2 decimals, highest first."""
    return _churn_by(churn, "country", plans, countries)


def engagement_distribution(customers: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Slice rows per engagement segment with each segment's share.

    The share divides by a total over the grouped result, which has at most
    four rows (the segments), so the unpartitioned window is bounded.
    """
    counts = slice_by(customers, plans, countries).groupBy("engagement_segment").agg(
        F.count(F.lit(1)).cast("long").alias("users")
    )
    total = F.sum("users").over(Window.partitionBy())
    return counts.select(
        "engagement_segment", "users", (F.lit(100.0) * F.col("users") / total.cast("double")).alias("share")
    )


def monthly_volume(transactions_fact: DataFrame, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Completed transactions and exact volume per calendar month of the slice."""
    rows = slice_by(transactions_fact.filter(F.col("status") == "completed"), plans, countries)
    monthly = rows.groupBy(F.col("transaction_month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("volume"),
    )
    return monthly.orderBy(F.asc_nulls_last("month"))


def dashboard_page(
    customers: DataFrame,
    transactions_fact: DataFrame,
    retention: DataFrame,
    churn: DataFrame,
    activation: DataFrame,
    plans=DEFAULT_PLANS,
    countries=DEFAULT_COUNTRIES,
) -> DataFrame:
    """Everything one dashboard page shows, as (panel, row_number, JSON payload) rows.

    Panels: the headline numbers, the retention trend, the funnel stages,
    churn by plan, the engagement distribution and the monthly volume.  Each
    panel is a small aggregate; the rows are serialised with ``to_json`` so
    panels of different shapes share one result without collecting anything.
    """

    def panel(name: str, df: DataFrame, order: list[Column]) -> DataFrame:
        ordered = Window.orderBy(*order)
        return df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(ordered).cast("int").alias("row_number"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"),
        )

    panels = [
        panel("kpis", dashboard_kpis(customers, transactions_fact, plans, countries), [F.lit(1)]),
        panel("retention_trend", retention_trend(retention, plans, countries), [F.asc_nulls_last("month")]),
        panel("funnel_stages", funnel_stages(activation, plans, countries), [F.col("stage_order")]),
        panel(
            "churn_by_plan",
            churn_by_plan(churn, plans, countries),
            [F.desc_nulls_last("churn_rate"), F.asc_nulls_last("plan_type")],
        ),
        panel(
            "engagement_distribution",
            engagement_distribution(customers, plans, countries),
            [F.asc_nulls_last("engagement_segment")],
        ),
        panel("monthly_volume", monthly_volume(transactions_fact, plans, countries), [F.asc_nulls_last("month")]),
    ]
    result = panels[0]
    for other in panels[1:]:
        result = result.unionByName(other)
    return result


# Reference SQL (DuckDB) over the marts, for the default slice.
DEFAULT_SLICE_SQL = "plan_type IN ('free', 'smart', 'metal') AND country IN ('de', 'at', 'es', 'fr')"

KPI_TOTAL_USERS_SQL = f"SELECT count(*) AS total_users FROM dim_users WHERE {DEFAULT_SLICE_SQL}"

KPI_VERIFIED_USERS_SQL = f"""
SELECT count(*) AS total_users, count(*) FILTER (WHERE kyc_status = 'verified') AS verified_users,
       round_even(100.0 * count(*) FILTER (WHERE kyc_status = 'verified') / greatest(count(*), 1), 1) AS verified_share
FROM dim_users WHERE {DEFAULT_SLICE_SQL}
"""

KPI_TOTAL_VOLUME_SQL = f"""
SELECT CAST(coalesce(round(sum(amount), 0), 0) AS BIGINT) AS total_volume
FROM fct_transactions WHERE status = 'completed' AND {DEFAULT_SLICE_SQL}
"""

KPI_AVG_LTV_SQL = f"""
SELECT coalesce(round(CAST(sum(lifetime_value) AS DECIMAL(38,6)) / count(*), 2), 0.0)::DOUBLE AS avg_ltv
FROM dim_users WHERE {DEFAULT_SLICE_SQL}
"""

RETENTION_TREND_SQL = f"""
SELECT signup_month AS month, avg(CAST(retention_rate_d1 AS DECIMAL(12,2)))::DOUBLE AS D1,
       avg(CAST(retention_rate_d7 AS DECIMAL(12,2)))::DOUBLE AS D7,
       avg(CAST(retention_rate_d30 AS DECIMAL(12,2)))::DOUBLE AS D30
FROM fct_retention WHERE {DEFAULT_SLICE_SQL} GROUP BY 1 ORDER BY 1 NULLS LAST
"""

FUNNEL_TOTALS_SQL = f"""
SELECT CAST(sum(total_registered) AS BIGINT) AS Registered, CAST(sum(total_kyc_verified) AS BIGINT) AS KYC_Verified,
       CAST(sum(total_card_activated) AS BIGINT) AS Card_Activated,
       CAST(sum(total_fully_activated) AS BIGINT) AS First_Transfer
FROM fct_activation_funnel WHERE {DEFAULT_SLICE_SQL}
"""

FUNNEL_STAGES_SQL = f"""
SELECT s.stage_order, s.stage, s.users, 100.0 * s.users / nullif(s.initial, 0) AS pct_of_initial
FROM ({FUNNEL_TOTALS_SQL}) t,
     LATERAL (VALUES (1, 'Registered', t.Registered, t.Registered),
                     (2, 'KYC Verified', t.KYC_Verified, t.Registered),
                     (3, 'Card Activated', t.Card_Activated, t.Registered),
                     (4, 'First Transfer', t.First_Transfer, t.Registered)) s(stage_order, stage, users, initial)
ORDER BY s.stage_order
"""

CHURN_BY_PLAN_SQL = f"""
SELECT plan_type, round(avg(CAST(churn_rate AS DECIMAL(12,2))), 2)::DOUBLE AS churn_rate
FROM fct_churn WHERE {DEFAULT_SLICE_SQL} GROUP BY 1 ORDER BY 2 DESC
"""

CHURN_BY_COUNTRY_SQL = f"""
SELECT country, round(avg(CAST(churn_rate AS DECIMAL(12,2))), 2)::DOUBLE AS churn_rate
FROM fct_churn WHERE {DEFAULT_SLICE_SQL} GROUP BY 1 ORDER BY 2 DESC
"""

ENGAGEMENT_DISTRIBUTION_SQL = f"""
SELECT engagement_segment, count(*) AS users, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM dim_users WHERE {DEFAULT_SLICE_SQL} GROUP BY 1
"""

MONTHLY_VOLUME_SQL = f"""
SELECT transaction_month AS month, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
FROM fct_transactions WHERE status = 'completed' AND {DEFAULT_SLICE_SQL} GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DASHBOARD_KPIS_SQL = f"""
SELECT u.total_users, u.verified_users, u.verified_share, v.total_volume, a.avg_ltv
FROM ({KPI_VERIFIED_USERS_SQL}) u, ({KPI_TOTAL_VOLUME_SQL}) v, ({KPI_AVG_LTV_SQL}) a
"""
