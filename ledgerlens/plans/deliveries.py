"""Keeping stored marts up to date: full loads, nightly deliveries and erasures.

A full load stores the raw tables, each user's history and the five marts as
one version.  After that a delivery of new raw rows costs what it touches: its
users' histories are extended by the new rows alone, and only those users'
customer rows, their transactions where their user data changed, and their
signup cohorts are worked out again.  Every version is published in one step,
together with the names of the deliveries in it, so a run that stopped can
start again and none is ever applied twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import COHORT
from ledgerlens.operators import cohorts, customers, funnel, histories, staging
from ledgerlens.plans.mart_store import MartStore, Version
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.schemas import RAW_SCHEMAS

HISTORIES = "state.user_histories"
TRANSACTIONS = "finance.fct_transactions"
CUSTOMERS = "product.dim_users"
COHORT_MARTS = ("product.fct_retention", "product.fct_churn", "marketing.fct_activation_funnel")
MARTS = (TRANSACTIONS, CUSTOMERS, *COHORT_MARTS)
RAW = {name: f"raw.{name}" for name in RAW_SCHEMAS}
_TRANSACTION_COLUMNS = [c for c in customers.FCT_TRANSACTION_COLUMNS if c not in ("country", "plan_type", "age_bucket")]

PLAN_OVERVIEW_SQL = """
WITH customers AS (
    SELECT country, plan_type, count(*) AS users, count_if(kyc_status = 'verified') AS verified_users,
           sum(lifetime_value) AS lifetime_value
    FROM product.dim_users GROUP BY country, plan_type
),
churn AS (
    SELECT country, plan_type, sum(churned_users) AS churned_users FROM product.fct_churn GROUP BY country, plan_type
),
activation AS (
    SELECT country, plan_type, sum(total_fully_activated) AS activated_users
    FROM marketing.fct_activation_funnel GROUP BY country, plan_type
)
SELECT c.country, c.plan_type, users, verified_users, CAST(lifetime_value AS DECIMAL(38,2)) AS lifetime_value,
       coalesce(churned_users, 0) AS churned_users, coalesce(activated_users, 0) AS activated_users
FROM customers c
LEFT JOIN churn h ON c.country <=> h.country AND c.plan_type <=> h.plan_type
LEFT JOIN activation a ON c.country <=> a.country AND c.plan_type <=> a.plan_type
"""
"""Customers, value, churn and activation per country and plan, from the stored marts."""


class ErasureIncomplete(RuntimeError):
    """Folders of earlier runs still hold erased rows; whoever keeps the storage has to delete them."""

    def __init__(self, folders: list[str]):
        super().__init__(f"{len(folders)} unused folders of earlier runs remain, among them {folders[:3]}")
        self.folders = folders


def _raw(store: MartStore, version: Version, parts: dict[str, list[str]] | None = None) -> RawTables:
    """The stored raw tables, or some parts of each."""
    return RawTables(*[store.read(version, table, parts and parts[table]) for table in RAW.values()])


def _histories_of(raw: RawTables) -> DataFrame:
    return histories.user_histories(
        staging.stg_transactions(raw.transactions), staging.stg_app_events(raw.events), staging.stg_cards(raw.cards)
    )


def _customer_rows(users: DataFrame, past: DataFrame, as_of: dt.date | str) -> DataFrame:
    return customers.customer_rows(users, histories.transaction_stats(past), histories.card_stats(past), as_of)


def _cohort_marts(users: DataFrame, past: DataFrame, as_of: dt.date | str) -> dict[str, DataFrame]:
    """The three marts by signup cohort, for whole cohorts of staged users."""
    activity = histories.activity_days(past)
    steps = funnel.onboarding_steps(users, histories.milestones(past))
    marts = cohorts.fct_retention(users, activity), cohorts.fct_churn(users, activity, as_of), funnel.fct_activation_funnel(steps)
    return dict(zip(COHORT_MARTS, marts, strict=True))


def full_load(store: MartStore, raw: RawTables, as_of: dt.date | str) -> Version:
    """Store the raw tables and all that is derived from them; the caller publishes the version."""
    version = store.new_version(as_of, max(df.count() for df in (raw.transactions, raw.events)))
    for name, df in raw.by_name().items():
        version = store.add(version, RAW[name], df.select(*RAW_SCHEMAS[name].fieldNames()))
    stored = _raw(store, version)
    version = store.add(version, HISTORIES, _histories_of(stored))
    users, past = staging.stg_users(stored.users), store.read(version, HISTORIES)
    version = store.add(version, TRANSACTIONS, customers.fct_transactions(staging.stg_transactions(stored.transactions), users))
    version = store.add(version, CUSTOMERS, _customer_rows(users, past, as_of))
    for table, df in _cohort_marts(users, past, as_of).items():
        version = store.add(version, table, df)
    return version


def _same_cohort(left: DataFrame, right: DataFrame):
    condition = F.lit(True)
    for column in COHORT:
        condition = condition & left[column].eqNullSafe(right[column])
    return condition


def _update_customers(
    store: MartStore, before: Version, version: Version, touched: DataFrame, as_of: dt.date | str
) -> Version:
    """Bring the customer and cohort marts in line with the raw users and histories of ``version``.

    ``touched`` are the users for whom either differs from ``before``.  A
    change of date concerns every customer and every cohort.
    """
    users, past = staging.stg_users(_raw(store, version).users), store.read(version, HISTORIES)
    if str(as_of) != before.as_of:
        version = store.add(version, CUSTOMERS, _customer_rows(users, past, as_of))
        for table, df in _cohort_marts(users, past, as_of).items():
            version = store.add(version, table, df)
        return version
    own = users.join(touched, "user_id", "left_semi")
    own_past = past.join(touched, "user_id", "left_semi")
    earlier = store.read(before, CUSTOMERS).join(touched, "user_id", "left_semi")
    changed = store.write(version, "state.cohorts", earlier.select(*COHORT).union(own.select(*COHORT)).distinct())
    version = store.replace_users(version, CUSTOMERS, touched, _customer_rows(own, own_past, as_of))
    cohort_schema = store.read(version, CUSTOMERS).select(*COHORT).schema
    changed = store.read(replace(version, schemas={"": cohort_schema.jsonValue()}), "", changed)
    members = users.join(changed, _same_cohort(users, changed), "left_semi")
    member_past = past.join(members.select("user_id").distinct(), "user_id", "left_semi")
    for table, df in _cohort_marts(members, member_past, as_of).items():
        old = store.read(before, table)
        kept = old.join(changed, _same_cohort(old, changed), "left_anti")
        version = store.add(version, table, kept.unionByName(df))
    return version


def _moved_transactions(store: MartStore, before: Version, moved: DataFrame) -> DataFrame:
    """Stored transactions of ``moved`` users, each as often as it was delivered.

    The fact holds a transaction once for each row of its user, so the copies
    of equal rows are counted and divided by the user's rows.
    """
    user_rows = staging.stg_users(_raw(store, before).users).join(moved, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_user_rows"))
    rows = store.read(before, TRANSACTIONS).join(moved, "user_id", "left_semi")
    counted = rows.groupBy(*_TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).join(user_rows, "user_id", "left")
    copies = F.expr("_copies DIV coalesce(_user_rows, 1)")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*_TRANSACTION_COLUMNS)


def apply_delivery(store: MartStore, delivered: RawTables, name: str, as_of: dt.date | str) -> DataFrame:
    """Add a delivery of new raw rows to the store and report each mart's changes.

    Returns ``mart``, ``n_rows``, ``n_added`` and ``n_removed``, comparing whole
    rows with the version before.  A delivery that is in the store already
    changes nothing and gives the report of its first time.
    """
    before = store.latest()
    if name not in before.deliveries:
        version = replace(before, number=before.number + 1, as_of=str(as_of))
        new_parts = {}
        for raw_name, df in delivered.by_name().items():
            table = RAW[raw_name]
            new_parts[table] = store.write(version, table, df.select(*RAW_SCHEMAS[raw_name].fieldNames()))
            version = replace(version, parts={**version.parts, table: [*before.parts[table], *new_parts[table]]})
        new = _raw(store, version, new_parts)
        new_users, new_transactions = staging.stg_users(new.users), staging.stg_transactions(new.transactions)

        added = store.add(version, "state.added_histories", _histories_of(new))
        added = store.read(added, "state.added_histories")
        past = store.read(before, HISTORIES)
        extended = histories.merged_histories(past.join(added, "user_id", "left_semi"), added)
        version = store.replace_users(version, HISTORIES, added.select("user_id"), extended)

        # Transactions stored earlier change only where their user got another row.
        renewed = new_users.select("user_id").distinct()
        moved = renewed.join(past.filter("n_transactions > 0"), "user_id", "left_semi")
        transactions = new_transactions.select(*_TRANSACTION_COLUMNS).unionByName(_moved_transactions(store, before, moved))
        users = staging.stg_users(_raw(store, version).users)
        concerned = users.join(added.select("user_id").union(renewed).distinct(), "user_id", "left_semi")
        version = store.replace_users(version, TRANSACTIONS, moved, customers.fct_transactions(transactions, concerned))

        touched = added.select("user_id").union(renewed).distinct()
        version = _update_customers(store, before, version, touched, as_of)
        report = [[t.split(".")[1], store.read(version, t).count(), *store.row_changes(before, version, t)] for t in MARTS]
        before = store.publish(replace(version, deliveries={**before.deliveries, name: report}))
    return store.spark.createDataFrame(before.deliveries[name], "mart string, n_rows bigint, n_added bigint, n_removed bigint")


def erase_users(store: MartStore, user_ids: DataFrame) -> DataFrame:
    """Remove all rows of some users (``user_id``) from the raw tables and marts, and the versions that held them.

    Returns ``namespace``, ``table_name``, ``rows_before`` and ``rows_after``.
    Raises ``ErasureIncomplete``, after the new version is published, when the
    store holds unused folders that an earlier run wrote: those aren't this
    run's to delete, and may hold erased rows.
    """
    before = store.latest()
    erased = store.write(before, "state.erased", user_ids.select(F.col("user_id").cast("string")).filter("user_id IS NOT NULL").distinct())
    erased = store.spark.read.schema("user_id string").parquet(*[f"{store.root}/{part}" for part in erased]) if erased else user_ids.limit(0)
    version = replace(before, number=before.number + 1)
    for table in (*RAW.values(), HISTORIES, TRANSACTIONS):
        held = erased.join(store.read(before, table), "user_id", "left_semi")
        version = store.replace_users(version, table, held, store.read(before, table, []))
    version = _update_customers(store, before, version, erased, before.as_of)
    tables = [*RAW.values(), *MARTS]
    rows = [(*t.split("."), store.read(before, t).count(), store.read(version, t).count()) for t in tables]
    remaining = store.clear_unused(store.publish(version))
    if remaining:
        raise ErasureIncomplete(remaining)
    return store.spark.createDataFrame(rows, "namespace string, table_name string, rows_before bigint, rows_after bigint")
