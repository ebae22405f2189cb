"""Stored tables: loading raw exports, building marts, refreshing, exporting, merging.

Every write goes to a folder no earlier run has used, and the catalog table
is then pointed at it.  So a new load or build replaces what readers see, a run
stopped part-way leaves the previous version in place and a rerun ends in the
same state, and nothing here ever deletes files it did not write in the same
run.  Folders live under the cluster's shared checkpoint folder unless a root
is given.  The nightly refresh keeps its tables in a ``MartStore``, where later
processes find them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import customers, quality, staging
from ledgerlens.plans.deliveries import MARTS, RAW, full_load
from ledgerlens.plans.mart_store import MartStore, drop_relation
from ledgerlens.plans.models import DEFAULT_AS_OF, BankModels
from ledgerlens.sources import synthetic
from ledgerlens.sources.delimited import read_delimited, write_delimited
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.schemas import RAW_SCHEMAS
from ledgerlens.sources.storage import shared_root

RAW_NAMESPACE = "raw"
STAGING_NAMESPACE = "staging"
QUALITY_NAMESPACE = "quality"


@dataclass(frozen=True)
class Warehouse:
    """A catalog of namespaces whose tables live in fresh folders under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def on_shared_storage(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, f"{shared_root(spark)}/ledgerlens/warehouse")

    def ensure_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/catalog/{namespace}.db'"
        )

    def store(self, df: DataFrame, namespace: str, name: str, bucket_by: tuple[str, int] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``namespace.name`` and point the catalog at it."""
        self.ensure_namespace(namespace)
        location = f"{self.root}/{namespace}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.format("parquet").option("path", location)
        staging_name = f"{namespace}.{name}__new_{uuid.uuid4().hex[:8]}"
        if bucket_by is not None:
            column, buckets = bucket_by
            writer.bucketBy(buckets, column).sortBy(column).saveAsTable(staging_name)
            drop_relation(self.spark, f"{namespace}.{name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {namespace}.{name}")
        else:
            writer.save()
            self.point(namespace, name, location)
        return self.spark.table(f"{namespace}.{name}")

    def write(self, df: DataFrame, namespace: str, name: str) -> str:
        """Write ``df`` to a new folder that no table uses yet, and return it."""
        location = f"{self.root}/{namespace}/{name}/v-{uuid.uuid4().hex}"
        df.write.parquet(location)
        return location

    def point(self, namespace: str, name: str, location: str) -> None:
        """Let ``namespace.name`` read from ``location``, in one step where its columns stay the same."""
        self.ensure_namespace(namespace)
        table = f"{namespace}.{name}"
        if self.spark.catalog.tableExists(table) and self.spark.catalog.getTable(table).tableType != "VIEW":
            if self.spark.table(table).schema == self.spark.read.parquet(location).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return
        drop_relation(self.spark, table)
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")

    def table(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(f"{namespace}.{name}")


def _count_rows(parts: list[tuple[dict, DataFrame]]) -> DataFrame:
    """One row per stored table with its row count, each counted by its own aggregate."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            *[F.lit(v).alias(k) for k, v in labels.items()], "n_rows"
        )
        for labels, df in parts
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# Loading ---------------------------------------------------------------------


def load_raw_tables(warehouse: Warehouse, raw: RawTables, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Store each raw export unchanged as ``raw.<table>`` and report the rows loaded."""
    stored = [
        ({"table_name": name}, warehouse.store(df.select(*RAW_SCHEMAS[name].fieldNames()), namespace, name))
        for name, df in raw.by_name().items()
    ]
    return _count_rows(stored).select("table_name", F.col("n_rows").alias("rows_loaded"))


# Raw table name -> the file its export is delivered as.
CSV_EXPORTS = {
    "users": "users.csv",
    "bank_transactions": "transactions.csv",
    "app_events": "app_events.csv",
    "cards": "cards.csv",
}


def load_csv_exports(warehouse: Warehouse, folder: str, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """Replace the raw tables by the comma-separated exports in ``folder``.

    All four exports are read to their end and stored before the first table
    changes, so a missing column or a malformed value leaves every table as it
    was.  Returns each table's rows and NULLs: ``table_name``, ``rows_loaded``,
    ``null_values``.
    """
    spark = warehouse.spark
    written = {
        name: warehouse.write(read_delimited(spark, f"{folder.rstrip('/')}/{file}", RAW_SCHEMAS[name]), namespace, name)
        for name, file in CSV_EXPORTS.items()
    }
    counts = []
    for name, location in written.items():
        warehouse.point(namespace, name, location)
        nulls = sum((F.col(c).isNull().cast("long") for c in RAW_SCHEMAS[name].fieldNames()), F.lit(0))
        rows = spark.read.schema(RAW_SCHEMAS[name]).parquet(location)
        counts.append(
            rows.agg(F.count(F.lit(1)).alias("rows_loaded"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values")).select(
                F.lit(name).alias("table_name"), "rows_loaded", "null_values"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def stored_raw_tables(warehouse: Warehouse, namespace: str = RAW_NAMESPACE) -> RawTables:
    tables = {name: warehouse.table(namespace, name) for name in RAW_SCHEMAS}
    return RawTables(tables["users"], tables["bank_transactions"], tables["app_events"], tables["cards"])


def generate_load_test_data(warehouse: Warehouse, users: DataFrame, seed: int = 42, namespace: str = "load_test") -> DataFrame:
    """Store invented transactions, app events and cards for the given raw users; returns the transactions.

    The same seed and users give the same rows.
    """
    known = synthetic.load_test_users(users)
    warehouse.store(synthetic.synth_app_events(known, seed), namespace, "app_events")
    warehouse.store(synthetic.synth_cards(known, seed), namespace, "cards")
    return warehouse.store(synthetic.synth_transactions(known, seed), namespace, "bank_transactions")


# Building --------------------------------------------------------------------


def build_marts(warehouse: Warehouse, raw: RawTables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Expose staging as views, store the five marts in their subject namespaces, report rows.

    The daily activity model feeds two marts; it is persisted for the
    duration of the build (and recomputed from lineage if an executor holding
    it is lost) and released afterwards.  Intermediates are never stored.
    """
    models = BankModels(raw, as_of)
    for name, df in models.staged().items():
        df.createOrReplaceTempView(name)
    activity = models.int_user_activity.persist(StorageLevel.MEMORY_AND_DISK)
    models.__dict__["int_user_activity"] = activity
    try:
        stored = [
            ({"mart": name, "subject": subject}, warehouse.store(df, subject, name))
            for name, (subject, df) in models.marts().items()
        ]
    finally:
        activity.unpersist()
    return _count_rows(stored)


def stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        name: warehouse.table(subject, name)
        for name, subject in (
            ("fct_transactions", "finance"),
            ("dim_users", "product"),
            ("fct_retention", "product"),
            ("fct_churn", "product"),
            ("fct_activation_funnel", "marketing"),
        )
    }


def refresh_marts(
    warehouse: Warehouse,
    raw: RawTables,
    as_of: dt.date | str = DEFAULT_AS_OF,
    fail_on_check_failure: bool = True,
) -> DataFrame:
    """The nightly batch: load raw tables, build marts, then run the 24 checks.

    Everything is stored as one new version of the ``MartStore`` under the
    warehouse's root, and published when the checks are done: readers see the
    previous refresh until then.  The verdicts are stored as
    ``quality.check_results``; with ``fail_on_check_failure``, a failed
    assertion raises after all of them have been evaluated, and the previous
    refresh stays.  Returns the stored tables with their row counts.
    """
    store = mart_store(warehouse)
    version = full_load(store, raw, as_of)
    tables = [*RAW.values(), *MARTS]
    stored = {table: store.read(version, table) for table in tables}
    relations = {
        **BankModels(RawTables(*[stored[table] for table in RAW.values()]), as_of).staged(),
        "dim_users": stored["product.dim_users"],
        "fct_transactions": stored["finance.fct_transactions"],
    }
    verdicts = warehouse.store(quality.run_quality_checks(relations), QUALITY_NAMESPACE, "check_results")
    if fail_on_check_failure:
        quality.assert_checks_pass(verdicts)
    store.register(store.publish(version), tables)
    rows = [(*table.split("."), df.count()) for table, df in stored.items()]
    return warehouse.spark.createDataFrame(rows, "namespace string, table_name string, n_rows bigint")


def mart_store(warehouse: Warehouse) -> MartStore:
    """Where the nightly refresh of a warehouse keeps its tables."""
    return MartStore(warehouse.spark, f"{warehouse.root}/marts")


# Exporting -------------------------------------------------------------------


def export_marts_csv(marts: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each mart as a folder of CSV part files with a header, then count rows read back.

    ``target`` must be a new folder (each export gets its own); existing
    output is never deleted.  Reading a folder back with the mart's schema
    gives the mart's rows: NULL is an empty field, dates are yyyy-MM-dd,
    decimals keep their two places and timestamps their microseconds.
    """
    counts = []
    for name, df in marts.items():
        path = f"{target.rstrip('/')}/{name}"
        write_delimited(df, path)
        counts.append(({"mart": name}, read_delimited(df.sparkSession, path, df.schema)))
    return _count_rows(counts)


# Merging ---------------------------------------------------------------------


def _one_row_per_id(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def transaction_fact_rows(raw_transactions: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Staged transactions with user attributes, one row per transaction_id.

    Users are reduced to one row per user_id first, so the join cannot
    multiply transactions.
    """
    users = _one_row_per_id(staged_users.filter(F.col("user_id").isNotNull()), "user_id")
    fact = customers.fct_transactions(staging.stg_transactions(raw_transactions), users)
    return _one_row_per_id(fact, "transaction_id")


def merge_transactions(
    warehouse: Warehouse, target: DataFrame, batch: DataFrame, namespace: str, name: str, buckets: int
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by transaction_id and store the result as a new version.

    A batch row replaces the target row with the same id; other batch rows
    are inserted.  Merging the same batch again gives the same table.  The
    target is bucketed by transaction_id, so the anti-join reads it without
    shuffling it.
    """
    batch = _one_row_per_id(batch, "transaction_id")
    kept = target.join(batch.select("transaction_id"), "transaction_id", "left_anti")
    merged = kept.unionByName(batch.select(*target.columns))
    return warehouse.store(merged, namespace, name, bucket_by=("transaction_id", buckets))


def merge_new_transactions(
    warehouse: Warehouse,
    raw: RawTables,
    cutoff: dt.datetime | str = "2024-07-01 00:00:00",
    namespace: str = "finance",
    name: str = "fct_transactions_merged",
    buckets: int = 8,
) -> DataFrame:
    """Build the target from transactions before ``cutoff``, then merge all later ones into it."""
    users = staging.stg_users(raw.users)
    stamp = F.to_timestamp_ntz(F.lit(str(cutoff)))
    before = raw.transactions.filter(F.col("created_at") < stamp)
    after = raw.transactions.filter(~F.coalesce(F.col("created_at") < stamp, F.lit(False)))
    target = warehouse.store(
        transaction_fact_rows(before, users), namespace, name, bucket_by=("transaction_id", buckets)
    )
    return merge_transactions(warehouse, target, transaction_fact_rows(after, users), namespace, name, buckets)


# Quarantine ------------------------------------------------------------------


def validate_and_quarantine_raw(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Store accepted rows as staged tables and rejected rows, with a reason, as a quarantine table.

    Also stores per-table counts of accepted and rejected rows
    (``quality.quarantine_counts``).  Returns the stored quarantine rows.
    """
    tables = raw.by_name()
    accepted = quality.accepted_raw_rows(tables)
    staged = {
        "stg_users": staging.stg_users(accepted["users"]),
        "stg_transactions": staging.stg_transactions(accepted["bank_transactions"]),
        "stg_app_events": staging.stg_app_events(accepted["app_events"]),
        "stg_cards": staging.stg_cards(accepted["cards"]),
    }
    for name, df in staged.items():
        warehouse.store(df, STAGING_NAMESPACE, name)
    rejected = warehouse.store(quality.rejected_raw_rows(tables), QUALITY_NAMESPACE, "quarantine")
    summary = _count_rows(
        [({"table_name": t, "outcome": "accepted"}, accepted[t]) for t in tables]
        + [({"table_name": t, "outcome": "rejected"}, rejected.filter(F.col("table_name") == t)) for t in tables]
    )
    warehouse.store(summary, QUALITY_NAMESPACE, "quarantine_counts")
    return rejected


# Report queries --------------------------------------------------------------


class ReportQueries:
    """Parameterised SQL over the stored marts, with results kept for repeated page views.

    Parameters are bound by name (``:plans``-style markers with ``args``), never
    pasted into the SQL text.  A result is computed once per (statement,
    arguments), persisted, and served from there until ``clear`` is called, for
    example after the nightly refresh replaced the marts.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._results: dict[tuple, DataFrame] = {}

    def run(self, sql: str, **args) -> DataFrame:
        key = (sql, tuple(sorted((k, repr(v)) for k, v in args.items())))
        if key not in self._results:
            self._results[key] = self.spark.sql(sql, args=args or None).persist()
        return self._results[key]

    def clear(self) -> None:
        for df in self._results.values():
            df.unpersist()
        self._results.clear()
