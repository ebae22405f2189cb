"""Stored marts after deliveries and erasures equal a full build over the same raw rows."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from fixtures import AS_OF, CARDS, EVENTS, TRANSACTIONS, USERS, edge_tables, ts
from pyspark.errors import ParseException

from ledgerlens.plans import deliveries, warehouse
from ledgerlens.plans.mart_store import MartStore
from ledgerlens.plans.models import BankModels
from ledgerlens.sources.raw import RawTables, load_raw_tables_from


def new_store(spark) -> MartStore:
    return MartStore(spark, tempfile.mkdtemp(prefix="ledgerlens-marts-"))


def assert_same(left, right):
    right = right.select(*left.columns)
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def assert_full_build(store, raw, as_of):
    version = store.latest()
    for name, (subject, df) in BankModels(raw, as_of).marts().items():
        stored = store.read(version, f"{subject}.{name}")
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in df.schema]
        assert_same(stored, df)
    for name, df in raw.by_name().items():
        assert_same(store.read(version, f"raw.{name}"), df)


def both(a: RawTables, b: RawTables) -> RawTables:
    return RawTables(*[x.unionAll(y) for x, y in zip(a.by_name().values(), b.by_name().values(), strict=True)])


# Made up: a second row for u1 with another plan, a new user who already had an orphan transaction, late rows without ids.
LATER = {
    "users": [("u1", ts("2024-01-10T00:00:00"), "DE", "ios", "verified", "METAL", None, "25-34"), ("u9", None, None, "ios", "verified", None, None, None)],
    "transactions": [TRANSACTIONS[0], ("t9", "u2", ts("2024-02-02T00:00:00"), 3.0, "EUR", "atm", None, "completed", "DE"), (None, None, None, None, None, None, None, None, None)],
    "events": [("e9", "u3", ts("2024-01-16T00:00:00"), "first_transfer", "ios"), ("e9", "u3", None, "first_transfer", "ios")],
    "cards": [("c9", "u2", None, "physical", None, None)],
}


def test_delivery_equals_a_full_build_and_is_applied_once(spark):
    store = new_store(spark)
    twice = TRANSACTIONS + TRANSACTIONS[:2]
    first, later = edge_tables(spark, transactions=twice), edge_tables(spark, **LATER)
    store.publish(deliveries.full_load(store, first, AS_OF))
    assert_full_build(store, first, AS_OF)
    old = {name: df.collect() for name, (_, df) in BankModels(first, AS_OF).marts().items()}

    report = deliveries.apply_delivery(store, later, "second", AS_OF).collect()
    assert_full_build(store, both(first, later), AS_OF)
    for row in report:
        subject = {"fct_transactions": "finance", "fct_activation_funnel": "marketing"}.get(row.mart, "product")
        after = store.read(store.latest(), f"{subject}.{row.mart}").collect()
        unmatched = list(old[row.mart])
        for kept in after:
            if kept in unmatched:
                unmatched.remove(kept)
        assert (row.n_rows, row.n_removed) == (len(after), len(unmatched))
        assert row.n_added == len(after) - len(old[row.mart]) + len(unmatched)

    version = store.latest()
    assert deliveries.apply_delivery(store, later, "second", AS_OF).collect() == report
    assert store.latest() == version
    # Another date changes recency and churn for everybody.
    deliveries.apply_delivery(store, edge_tables(spark, [], [], [], []), "none", "2024-06-30")
    assert_full_build(store, both(first, later), "2024-06-30")


def test_stopped_delivery_leaves_the_old_marts_and_can_start_again(spark, monkeypatch):
    store = new_store(spark)
    first, later = edge_tables(spark), edge_tables(spark, **LATER)
    store.publish(deliveries.full_load(store, first, AS_OF))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(MartStore, "publish", stop)
        deliveries.apply_delivery(store, later, "second", AS_OF)
    assert_full_build(MartStore(spark, store.root), first, AS_OF)
    deliveries.apply_delivery(MartStore(spark, store.root), later, "second", AS_OF)
    assert_full_build(store, both(first, later), AS_OF)


def test_erased_users_are_in_no_file(spark):
    store = new_store(spark)
    raw = edge_tables(spark)
    store.publish(deliveries.full_load(store, raw, AS_OF))
    deliveries.apply_delivery(store, edge_tables(spark, **LATER), "second", AS_OF)
    ids = spark.createDataFrame([("u1",), ("u9",), ("nobody",), (None,)], "user_id string")
    report = {r.table_name: (r.rows_before, r.rows_after) for r in deliveries.erase_users(store, ids).collect()}
    gone = {"u1", "u9"}
    left = edge_tables(
        spark,
        [r for r in USERS + LATER["users"] if r[0] not in gone],
        *[[r for r in rows if r[1] not in gone] for rows in (TRANSACTIONS + LATER["transactions"], EVENTS + LATER["events"], CARDS + LATER["cards"])],
    )
    assert_full_build(store, left, AS_OF)
    assert report["users"] == (8, 5) and report["cards"] == (4, 3)
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    for folder in Path(store.root, "data").iterdir():
        if list(folder.rglob("*.parquet")):
            rows = files.parquet(str(folder))
            assert "user_id" not in rows.columns or rows.filter("user_id IN ('u1', 'u9')").isEmpty()
    again = deliveries.erase_users(store, ids).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    # What another process wrote isn't deleted, and is reported.
    with pytest.raises(deliveries.ErasureIncomplete):
        deliveries.erase_users(MartStore(spark, store.root), spark.createDataFrame([("u2",)], "user_id string"))


def test_a_later_process_queries_the_last_refresh(spark, tmp_path):
    """The refresh runs in a process of its own; here only its folder is known."""
    for name, df in edge_tables(spark).by_name().items():
        df.write.parquet(f"{tmp_path}/raw/{name}.parquet")
    command = [sys.executable, "-m", "ledgerlens", "refresh", "--data", f"{tmp_path}/raw", "--as-of", str(AS_OF), "--root", f"{tmp_path}/store"]
    repo = str(Path(__file__).parents[1])
    subprocess.run(command, check=True, cwd=repo, env={**os.environ, "SPARK_SUBMIT_OPTS": "-Dspark.ui.enabled=false"}, capture_output=True)
    store = warehouse.mart_store(warehouse.Warehouse(spark, f"{tmp_path}/store"))
    rows = {(r.country, r.plan_type): tuple(r)[2:] for r in store.query(deliveries.PLAN_OVERVIEW_SQL, deliveries.MARTS).collect()}
    assert rows == {("de", "free"): (4, 3, Decimal("35.50"), 3, 2), ("fr", "metal"): (1, 1, Decimal("0.00"), 0, 0)}
    # A version that isn't published yet stays unseen, and statements can't write.
    deliveries.full_load(store, edge_tables(spark, users=[]), AS_OF)
    assert store.query("SELECT count(*) AS n FROM product.dim_users -- all\n;", deliveries.MARTS).first().n == 5
    for statement in ("DROP VIEW product.dim_users", "INSERT INTO product.dim_users SELECT * FROM product.dim_users"):
        with pytest.raises(ParseException):
            store.query(statement, deliveries.MARTS)


def test_tables_of_a_folder(spark, small_dir):
    raw = load_raw_tables_from(spark, small_dir)
    store = new_store(spark)
    early = RawTables(*[df.filter("created_at < '2024-06-01'") for df in raw.by_name().values()])
    late = RawTables(*[df.filter("created_at IS NULL OR created_at >= '2024-06-01'") for df in raw.by_name().values()])
    store.publish(deliveries.full_load(store, early, "2025-01-01"))
    deliveries.apply_delivery(store, late, "late", "2025-01-01")
    assert_full_build(store, raw, "2025-01-01")
