"""Runnable jobs: each takes a Spark session and the folder of raw exports.

Every job reads the four raw tables from ``data_dir`` (``<table>.parquet``),
builds what it needs through ``BankModels`` and returns a lazy DataFrame.
Optional keyword arguments carry the business parameters (``as_of``, the
plan and country slice); their defaults are the ones the dashboard uses.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import DEFAULT_COUNTRIES, DEFAULT_PLANS, as_timestamp
from ledgerlens.operators import cohorts, customers, engagement, funnel, models, quality, reports, spending, staging
from ledgerlens.plans import deliveries, privacy, warehouse
from ledgerlens.plans.mart_store import MartStore
from ledgerlens.plans.models import DEFAULT_AS_OF, BankModels
from ledgerlens.sources.raw import RawTables, load_raw_tables_from
from ledgerlens.sources.storage import new_run_folder, shared_root


def _models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> BankModels:
    return BankModels.from_dir(spark, data_dir, as_of)


# Staging ---------------------------------------------------------------------


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_users


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_transactions


def stg_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_app_events


def stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).stg_cards


# Intermediates and marts -------------------------------------------------------


def int_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).int_user_activity


def int_onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).int_onboarding_funnel


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).fct_transactions


def dim_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).dim_users


def fct_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).fct_retention


def fct_churn(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _models(spark, data_dir, as_of).fct_churn


def fct_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _models(spark, data_dir).fct_activation_funnel


def funnel_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return funnel.funnel_by_platform(m.stg_users, m.stg_app_events)


def monthly_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return cohorts.monthly_churn_history(m.stg_users, m.int_user_activity)


def time_to_churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return cohorts.time_to_churn_curve(m.stg_users, m.int_user_activity)


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return cohorts.cohort_retention_curve(m.stg_users, m.int_user_activity)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return cohorts.approx_cohort_retention(m.stg_users, m.int_user_activity)


def top_users_by_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_users_by_lifetime_value(_models(spark, data_dir).dim_users)


def user_ltv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_ltv_rank(_models(spark, data_dir).dim_users)


def time_to_first_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.time_to_first_transaction(_models(spark, data_dir).dim_users)


def card_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return customers.card_portfolio(m.stg_cards, m.stg_users)


def monthly_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return customers.monthly_card_activity(m.stg_cards, m.stg_transactions)


# Reports ---------------------------------------------------------------------


def kpi_total_users(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.kpi_total_users(_models(spark, data_dir).dim_users, plans, countries)


def kpi_verified_users(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.kpi_verified_users(_models(spark, data_dir).dim_users, plans, countries)


def kpi_total_volume(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.kpi_total_volume(_models(spark, data_dir).fct_transactions, plans, countries)


def kpi_avg_ltv(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.kpi_avg_ltv(_models(spark, data_dir).dim_users, plans, countries)


def dashboard_kpis(spark, data_dir, as_of=DEFAULT_AS_OF, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return reports.dashboard_kpis(m.dim_users, m.fct_transactions, plans, countries)


def retention_trend(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.retention_trend(_models(spark, data_dir).fct_retention, plans, countries)


def funnel_totals(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.funnel_totals(_models(spark, data_dir).fct_activation_funnel, plans, countries)


def funnel_stages(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.funnel_stages(_models(spark, data_dir).fct_activation_funnel, plans, countries)


def churn_by_plan(spark, data_dir, as_of=DEFAULT_AS_OF, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.churn_by_plan(_models(spark, data_dir, as_of).fct_churn, plans, countries)


def churn_by_country(spark, data_dir, as_of=DEFAULT_AS_OF, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.churn_by_country(_models(spark, data_dir, as_of).fct_churn, plans, countries)


def engagement_distribution(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.engagement_distribution(_models(spark, data_dir).dim_users, plans, countries)


def monthly_volume(spark, data_dir, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    return reports.monthly_volume(_models(spark, data_dir).fct_transactions, plans, countries)


def dashboard_page(spark, data_dir, as_of=DEFAULT_AS_OF, plans=DEFAULT_PLANS, countries=DEFAULT_COUNTRIES) -> DataFrame:
    m = _models(spark, data_dir, as_of)
    return reports.dashboard_page(
        m.dim_users, m.fct_transactions, m.fct_retention, m.fct_churn, m.fct_activation_funnel, plans, countries
    )


# Quality ---------------------------------------------------------------------


def _check_relations(m: BankModels) -> dict[str, DataFrame]:
    return {**m.staged(), "dim_users": m.dim_users, "fct_transactions": m.fct_transactions}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unique_violations(_check_relations(_models(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(_check_relations(_models(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_value_violations(_check_relations(_models(spark, data_dir)))


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return quality.check_relationship(m.stg_transactions, "user_id", m.stg_users, "user_id").select(
        "transaction_id", "user_id"
    )


def run_quality_checks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.run_quality_checks(_check_relations(_models(spark, data_dir, as_of)))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(_models(spark, data_dir).raw.by_name())


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_columns(_models(spark, data_dir).raw.by_name())


def conflicting_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_user_rows(_models(spark, data_dir).raw.users)


def activity_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return quality.activity_before_signup(m.stg_users, m.stg_app_events, m.stg_transactions, m.stg_cards)


# Engagement ------------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_active_users(_models(spark, data_dir).int_user_activity)


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.monthly_active_users(_models(spark, data_dir).int_user_activity)


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.approx_monthly_active_users(_models(spark, data_dir).int_user_activity)


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.rolling_7day_active_users(_models(spark, data_dir).int_user_activity)


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.growth_accounting(_models(spark, data_dir).int_user_activity)


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activity_streaks(_models(spark, data_dir).int_user_activity)


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekly_active_users(_models(spark, data_dir).int_user_activity)


def kyc_conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.kyc_conversion_by_country(_models(spark, data_dir).stg_users)


def card_activation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return funnel.card_activation_lag(m.stg_cards, m.stg_app_events)


def support_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return engagement.support_contact_rate(m.stg_users, m.stg_app_events, m.stg_transactions)


def platform_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return engagement.platform_mismatch(m.stg_users, m.stg_app_events)


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.app_sessions(_models(spark, data_dir).stg_app_events)


# Spending --------------------------------------------------------------------


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.amount_histogram(_models(spark, data_dir).stg_transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.approx_amount_quantiles(_models(spark, data_dir).stg_transactions)


def transaction_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.transaction_status_mix(_models(spark, data_dir).stg_transactions)


def currency_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.currency_volume(_models(spark, data_dir).stg_transactions)


def merchant_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.merchant_category_volume(_models(spark, data_dir).stg_transactions)


def user_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.user_monthly_spend(_models(spark, data_dir).stg_transactions)


def notification_response(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return spending.notification_response(m.stg_app_events, m.stg_transactions)


def inter_transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.inter_transaction_gaps(_models(spark, data_dir).stg_transactions)


def pareto_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.pareto_volume_share(_models(spark, data_dir).stg_transactions)


def monthly_revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return spending.monthly_revenue_per_user(m.stg_users, m.stg_transactions)


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return customers.volume_reconciliation(m.raw.transactions, m.stg_users, m.dim_users)


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.volume_rollup(_models(spark, data_dir).fct_transactions)


# Stored tables ----------------------------------------------------------------


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.load_raw_tables(wh, load_raw_tables_from(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.build_marts(wh, load_raw_tables_from(spark, data_dir), as_of)


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, fail_on_check_failure=False, root: str | None = None
) -> DataFrame:
    """The nightly batch over the exports in ``data_dir``, stored under ``root``.

    The exports are dirty by nature, so by default failed assertions are
    stored with the verdicts rather than raised; pass
    ``fail_on_check_failure=True`` to make the run fail on them.
    """
    wh = warehouse.Warehouse(spark, root) if root else warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.refresh_marts(wh, load_raw_tables_from(spark, data_dir), as_of, fail_on_check_failure)


def export_marts_csv(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    marts = {name: df for name, (_, df) in _models(spark, data_dir, as_of).marts().items()}
    return warehouse.export_marts_csv(marts, target or new_run_folder(spark, "csv-export"))


def load_csv_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replace the stored raw tables by the comma-separated exports in ``export_dir``."""
    return warehouse.load_csv_exports(warehouse.Warehouse.on_shared_storage(spark), export_dir)


def incremental_refresh(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cutoff="2024-12-01 00:00:00", root: str | None = None
) -> DataFrame:
    """Add the raw rows created from ``cutoff`` on to a store of marts and report what changed in each.

    A new store first gets all earlier rows as a full load; ``root`` names a
    store to go on with.  Rows without a time count as new.
    """
    store = MartStore(spark, root or new_run_folder(spark, "marts"))
    tables = load_raw_tables_from(spark, data_dir).by_name().values()
    is_early = F.coalesce(F.col("created_at") < as_timestamp(cutoff), F.lit(False))
    if store.latest() is None:
        store.publish(deliveries.full_load(store, RawTables(*[df.filter(is_early) for df in tables]), as_of))
    later = RawTables(*[df.filter(~is_early) for df in tables])
    return deliveries.apply_delivery(store, later, f"created from {cutoff}", as_of)


def erase_user_data(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, user_ids: DataFrame | None = None) -> DataFrame:
    """Store the tables of ``data_dir``, then erase users from them: by default those whose identity check failed."""
    store = MartStore(spark, new_run_folder(spark, "marts"))
    raw = load_raw_tables_from(spark, data_dir)
    store.publish(deliveries.full_load(store, raw, as_of))
    if user_ids is None:
        user_ids = staging.stg_users(raw.users).filter("kyc_status = 'failed'").select("user_id")
    return deliveries.erase_users(store, user_ids)


def export_user_data(spark: SparkSession, data_dir: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Write a bundle of all raw rows for each user who asked: by default everyone on the metal plan."""
    raw = load_raw_tables_from(spark, data_dir)
    if user_ids is None:
        user_ids = staging.stg_users(raw.users).filter("plan_type = 'metal'").select("user_id")
    return privacy.export_user_data(raw, user_ids, new_run_folder(spark, "user-data"))


def pseudonymise_raw_tables(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Store the raw tables without e-mails and real ids, and count each person's rows in the copies.

    Without a ``key`` a new secret one is drawn and forgotten, so that nobody can
    link these copies to people or to other copies.
    """
    raw = load_raw_tables_from(spark, data_dir)
    copies = privacy.pseudonymise(raw, key or secrets.token_bytes(32), new_run_folder(spark, "pseudonymised"))
    return privacy.rows_per_person(copies)


def query_stored_marts(
    spark: SparkSession, root: str | None = None, statement: str = deliveries.PLAN_OVERVIEW_SQL
) -> DataFrame:
    """Answer a SQL query from the marts that an earlier refresh stored under ``root``."""
    wh = warehouse.Warehouse(spark, root) if root else warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.mart_store(wh).query(statement, deliveries.MARTS)


def generate_load_test_data(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Invent activity for the users of ``data_dir`` and store it as raw tables of their own."""
    wh = warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.generate_load_test_data(wh, load_raw_tables_from(spark, data_dir).users, seed)


def merge_new_transactions(spark: SparkSession, data_dir: str, cutoff="2024-07-01 00:00:00") -> DataFrame:
    wh = warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.merge_new_transactions(wh, load_raw_tables_from(spark, data_dir), cutoff)


def validate_and_quarantine_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse.Warehouse.on_shared_storage(spark)
    return warehouse.validate_and_quarantine_raw(wh, load_raw_tables_from(spark, data_dir))


# Models ------------------------------------------------------------------------


def _reliable(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Model fitting passes over its input many times; cutting the lineage here
    means a lost executor costs a re-read of the written rows, not a rebuild
    of the features from the raw tables.
    """
    shared_root(spark)
    return df.checkpoint(eager=True)


def churn_propensity_model(spark: SparkSession, data_dir: str, cutoff="2024-09-01", horizon_end="2024-10-30") -> DataFrame:
    """Train on non-holdout users, store the model and its holdout AUC, return every user's score."""
    m = _models(spark, data_dir)
    training = _reliable(
        spark, models.churn_training_set(m.stg_users, m.stg_cards, m.int_user_activity, cutoff, horizon_end)
    )
    fitted = models.fit_churn_model(training)
    folder = new_run_folder(spark, "churn-model")
    fitted.write().save(f"{folder}/model")
    scores = models.score_churn(fitted, training)
    auc = models.holdout_auc(scores)
    spark.createDataFrame([(str(cutoff), float(auc))], "cutoff string, holdout_auc double").write.parquet(
        f"{folder}/metrics"
    )
    return scores


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return models.transaction_anomaly_scores(m.stg_transactions, m.stg_users)


def user_behaviour_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    m = _models(spark, data_dir)
    features = _reliable(spark, models.user_behaviour_features(m.dim_users, m.int_user_activity))
    fitted = models.fit_user_clusters(features, k=k)
    fitted.write().save(f"{new_run_folder(spark, 'cluster-model')}/model")
    return models.assign_clusters(fitted, features)


def ltv_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Forecast from ``as_of``, the day after the data ends, with all history before it."""
    m = _models(spark, data_dir)
    return models.ltv_forecast(m.stg_users, m.stg_transactions, m.int_user_activity, as_of, horizon_days, data_end=as_of)
