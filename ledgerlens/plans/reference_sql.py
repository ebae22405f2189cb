"""Reference SQL for the jobs, as plain DuckDB statements over the raw tables.

Each statement reads the raw tables ``users``, ``bank_transactions``,
``app_events`` and ``cards``, and some of the models built from them, and states what a job returns in the most direct
relational form (distinct counts, full outer joins, window ranks), with no
concern for scale.  The tests run them with DuckDB on small tables and compare
the results with the Spark jobs, which compute the same thing with plans that
scale out.  The pieces live beside the operators they describe; this module
only strings them together.
"""

from __future__ import annotations

from ledgerlens.operators import cohorts, customers, engagement, funnel, quality, reports, spending, staging


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


#: Models that statements read as tables of these names, beside the raw ones.
MODELS = ("int_user_activity", "int_onboarding_funnel", "dim_users", "fct_retention", "fct_churn", "fct_activation_funnel")


def model_ctes() -> str:
    """Staged relations and the transaction fact as common table expressions."""
    return _with(staging.STAGED_RELATIONS_SQL, customers.TRANSACTION_FACT_SQL)


def _over_models(body: str, *extra_ctes: str) -> str:
    ctes = model_ctes()
    if extra_ctes:
        ctes = ctes.rstrip() + ",\n" + ",\n".join(c.strip().rstrip(",") for c in extra_ctes) + "\n"
    body = body.strip()
    if body[:4].upper() == "WITH":
        return ctes.rstrip() + ",\n" + body[4:]
    return ctes + body


def raw_table_statements() -> dict[str, str]:
    """Those of ``reference_statements`` that need no table of ``MODELS``."""
    return {job: sql for job, sql in reference_statements().items() if not any(model in sql for model in MODELS)}


def reference_statements() -> dict[str, str]:
    """Job name -> DuckDB statement computing the same result with default parameters."""
    m = _over_models

    return {
        "stg_users": m("SELECT * FROM stg_users"),
        "stg_transactions": m("SELECT * FROM stg_transactions"),
        "stg_app_events": m("SELECT * FROM stg_app_events"),
        "stg_cards": m("SELECT * FROM stg_cards"),
        "fct_transactions": m("SELECT * FROM fct_transactions"),
        "funnel_by_platform": m("SELECT * FROM funnel_by_platform", funnel.FUNNEL_BY_PLATFORM_SQL),
        "cohort_retention_curve": m("SELECT * FROM cohort_retention_curve", cohorts.RETENTION_CURVE_SQL),
        "monthly_churn_history": m("SELECT * FROM monthly_churn_history", cohorts.MONTHLY_CHURN_HISTORY_SQL),
        "time_to_churn_curve": m("SELECT * FROM time_to_churn_curve", cohorts.TIME_TO_CHURN_CURVE_SQL),
        "monthly_revenue_per_user": m("SELECT * FROM monthly_revenue_per_user", spending.MONTHLY_REVENUE_PER_USER_SQL),
        "volume_reconciliation": m("SELECT * FROM volume_reconciliation", customers.VOLUME_RECONCILIATION_SQL),
        "top_users_by_lifetime_value": m(
            "SELECT * FROM top_users_by_lifetime_value", customers.TOP_USERS_BY_VALUE_SQL
        ),
        "user_ltv_rank": m("SELECT * FROM user_ltv_rank", customers.LTV_RANK_SQL),
        "time_to_first_transaction": m(
            "SELECT * FROM time_to_first_transaction", customers.TIME_TO_FIRST_TRANSACTION_SQL
        ),
        "card_portfolio": m("SELECT * FROM card_portfolio", customers.CARD_PORTFOLIO_SQL),
        "kpi_total_users": m(reports.KPI_TOTAL_USERS_SQL),
        "kpi_verified_users": m(reports.KPI_VERIFIED_USERS_SQL),
        "kpi_total_volume": m(reports.KPI_TOTAL_VOLUME_SQL),
        "kpi_avg_ltv": m(reports.KPI_AVG_LTV_SQL),
        "dashboard_kpis": m(reports.DASHBOARD_KPIS_SQL),
        "retention_trend": m(reports.RETENTION_TREND_SQL),
        "funnel_totals": m(reports.FUNNEL_TOTALS_SQL),
        "funnel_stages": m(reports.FUNNEL_STAGES_SQL),
        "churn_by_plan": m(reports.CHURN_BY_PLAN_SQL),
        "churn_by_country": m(reports.CHURN_BY_COUNTRY_SQL),
        "engagement_distribution": m(reports.ENGAGEMENT_DISTRIBUTION_SQL),
        "monthly_volume": m(reports.MONTHLY_VOLUME_SQL),
        "check_unique": m(quality.UNIQUE_VIOLATIONS_SQL),
        "check_not_null": m(quality.NULL_COUNTS_SQL),
        "check_accepted_values": m(quality.ACCEPTED_VALUE_VIOLATIONS_SQL),
        "check_relationship": m(quality.ORPHAN_TRANSACTIONS_SQL),
        "duplicate_raw_rows": quality.DUPLICATE_RAW_ROWS_SQL,
        "conflicting_user_rows": quality.CONFLICTING_USER_ROWS_SQL,
        "activity_before_signup": m(quality.ACTIVITY_BEFORE_SIGNUP_SQL),
        "validate_and_quarantine_raw": quality.REJECTED_RAW_ROWS_SQL,
        "daily_active_users": m(engagement.DAILY_ACTIVE_USERS_SQL),
        "monthly_active_users": m(engagement.MONTHLY_ACTIVE_USERS_SQL),
        "rolling_7day_active_users": m(engagement.ROLLING_ACTIVE_USERS_SQL),
        "growth_accounting": m(engagement.GROWTH_ACCOUNTING_SQL),
        "activity_streaks": m(engagement.ACTIVITY_STREAKS_SQL),
        "support_contact_rate": m(engagement.SUPPORT_CONTACT_RATE_SQL),
        "platform_mismatch": m(engagement.PLATFORM_MISMATCH_SQL),
        "app_sessions": m(engagement.APP_SESSIONS_SQL),
        "amount_histogram": m(spending.AMOUNT_HISTOGRAM_SQL),
        "transaction_status_mix": m(spending.TRANSACTION_STATUS_MIX_SQL),
        "currency_volume": m(spending.CURRENCY_VOLUME_SQL),
        "merchant_category_volume": m(spending.MERCHANT_CATEGORY_VOLUME_SQL),
        "user_monthly_spend": m(spending.USER_MONTHLY_SPEND_SQL),
        "inter_transaction_gaps": m(spending.INTER_TRANSACTION_GAPS_SQL),
        "notification_response": m(spending.NOTIFICATION_RESPONSE_SQL),
        "pareto_volume_share": m(spending.PARETO_VOLUME_SHARE_SQL),
        "volume_rollup": m(spending.VOLUME_ROLLUP_SQL),
        "weekly_active_users": m(engagement.WEEKLY_ACTIVE_USERS_SQL),
        "kyc_conversion_by_country": m("SELECT * FROM kyc_conversion_by_country", funnel.KYC_CONVERSION_SQL),
        "card_activation_lag": m("SELECT * FROM card_activation_lag", funnel.CARD_ACTIVATION_LAG_SQL),
        "monthly_card_activity": m("SELECT * FROM monthly_card_activity", customers.MONTHLY_CARD_ACTIVITY_SQL),
    }
