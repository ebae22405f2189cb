"""Stored tables and streams: round trips, reruns and equality with the batch models."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from fixtures import ts
from pyspark.sql import functions as F

from ledgerlens.plans import warehouse
from ledgerlens.plans.models import BankModels
from ledgerlens.sources.raw import load_raw_tables_from
from ledgerlens.sources.schemas import TRANSACTIONS_SCHEMA
from ledgerlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def _rows(df):
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def test_load_twice_gives_identical_tables(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh")
    raw = load_raw_tables_from(spark, small_dir)
    first = {r["table_name"]: r["rows_loaded"] for r in warehouse.load_raw_tables(wh, raw).collect()}
    stored_once = _rows(wh.table("raw", "bank_transactions"))
    second = {r["table_name"]: r["rows_loaded"] for r in warehouse.load_raw_tables(wh, raw).collect()}
    assert first == second == {name: df.count() for name, df in raw.by_name().items()}
    assert _rows(wh.table("raw", "bank_transactions")) == stored_once


def test_build_stores_marts_equal_to_models(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh")
    raw = load_raw_tables_from(spark, small_dir)
    built = {r["mart"]: (r["subject"], r["n_rows"]) for r in warehouse.build_marts(wh, raw).collect()}
    models = BankModels(raw)
    for name, (subject, df) in models.marts().items():
        assert built[name] == (subject, df.count())
        assert _rows(wh.table(subject, name)) == _rows(df)


def test_refresh_reports_every_table_and_can_fail_on_checks(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh")
    raw = load_raw_tables_from(spark, small_dir)
    result = warehouse.refresh_marts(wh, raw, fail_on_check_failure=False).collect()
    assert len(result) == 9
    assert {r["namespace"] for r in result} == {"raw", "finance", "product", "marketing"}
    assert wh.table("quality", "check_results").count() == 24
    from ledgerlens.operators.quality import QualityCheckFailed

    with pytest.raises(QualityCheckFailed):
        warehouse.refresh_marts(wh, raw, fail_on_check_failure=True)


def test_merge_keeps_one_row_per_transaction_and_is_idempotent(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh")
    raw = load_raw_tables_from(spark, small_dir)
    merged = warehouse.merge_new_transactions(wh, raw)
    staged_ids = BankModels(raw).stg_transactions.select("transaction_id").distinct()
    assert merged.count() == merged.select("transaction_id").distinct().count() == staged_ids.count()
    again = warehouse.merge_transactions(
        wh,
        merged,
        warehouse.transaction_fact_rows(
            raw.transactions.filter(~F.coalesce(F.col("created_at") < F.lit("2024-07-01").cast("timestamp_ntz"), F.lit(False))),
            BankModels(raw).stg_users,
        ),
        "finance",
        "fct_transactions_merged",
        8,
    )
    assert _rows(again) == _rows(merged)


def test_quarantine_splits_every_raw_row(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh")
    raw = load_raw_tables_from(spark, small_dir)
    rejected = warehouse.validate_and_quarantine_raw(wh, raw)
    counts = {(r["table_name"], r["outcome"]): r["n_rows"] for r in wh.table("quality", "quarantine_counts").collect()}
    for name, df in raw.by_name().items():
        assert counts[(name, "accepted")] + counts[(name, "rejected")] == df.count()
    assert rejected.filter(F.col("table_name") == "bank_transactions").count() == counts[("bank_transactions", "rejected")]
    assert wh.table("staging", "stg_transactions").count() == BankModels(raw).stg_transactions.count()


def _land(spark, small_dir, table, folder, slices=3):
    df = spark.read.parquet(f"{small_dir}/{table}.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    bounds = sorted(r["_i"] for r in df.select("_i").collect())
    for k in range(slices):
        lo, hi = bounds[k * n // slices], bounds[min((k + 1) * n // slices, n) - 1]
        df.filter(F.col("_i").between(lo, hi)).drop("_i").coalesce(1).write.parquet(f"{folder}/{table}-{k}")
    return f"{folder}/{table}-*"


def test_streamed_activity_equals_batch_and_survives_restart(spark, small_dir, root):
    events = _land(spark, small_dir, "app_events", f"{root}/landing")
    tx = _land(spark, small_dir, "bank_transactions", f"{root}/landing")
    out = f"{root}/stream-activity"
    streamed = streams.stream_user_activity(spark, events, tx, f"{out}/updates", f"{out}/checkpoint", files_per_trigger=1)
    batch = BankModels(load_raw_tables_from(spark, small_dir)).int_user_activity
    assert _rows(streamed) == _rows(batch)
    again = streams.stream_user_activity(spark, events, tx, f"{out}/updates", f"{out}/checkpoint", files_per_trigger=1)
    assert _rows(again) == _rows(batch)


def test_streamed_activity_counts_a_repeated_batch_once_and_keeps_no_state(spark, small_dir, tmp_path):
    events = _land(spark, small_dir, "app_events", f"{tmp_path}/landing")
    tx = _land(spark, small_dir, "bank_transactions", f"{tmp_path}/landing")
    updates = tmp_path / "updates"
    streams.stream_user_activity(spark, events, tx, str(updates), f"{tmp_path}/checkpoint", files_per_trigger=1)
    assert not (tmp_path / "checkpoint" / "state").exists()
    for attempt in (updates / "batch_id=1").glob("attempt=*"):
        shutil.copytree(attempt, attempt.with_name("attempt=run-0"))
    batch = BankModels(load_raw_tables_from(spark, small_dir)).int_user_activity
    assert _rows(streams.user_activity_from_updates(spark, str(updates))) == _rows(batch)


def test_streamed_dedup_and_hourly_counts(spark, small_dir, root):
    tx = _land(spark, small_dir, "bank_transactions", f"{root}/landing2")
    out = f"{root}/stream-dedup"
    table = streams.stream_deduplicated_transactions(spark, tx, f"{out}/t", f"{out}/c", files_per_trigger=1)
    staged = BankModels(load_raw_tables_from(spark, small_dir)).stg_transactions
    assert table.count() == table.select("transaction_id").distinct().count() == staged.select("transaction_id").distinct().count()
    again = streams.stream_deduplicated_transactions(spark, tx, f"{out}/t", f"{out}/c", files_per_trigger=1)
    assert again.count() == table.count()

    events = _land(spark, small_dir, "app_events", f"{root}/landing3")
    hourly = streams.stream_hourly_event_counts(spark, events, f"{root}/h/u", f"{root}/h/c", files_per_trigger=1)
    staged_events = BankModels(load_raw_tables_from(spark, small_dir)).stg_app_events.filter(F.col("created_at").isNotNull())
    expected = staged_events.groupBy(F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")
    )
    assert _rows(hourly.select("window_start", "event_type", "n_events", "n_users")) == _rows(expected)


def test_late_event_report_accounts_for_every_event(spark, small_dir, root):
    events = _land(spark, small_dir, "app_events", f"{root}/landing4", slices=4)
    report = streams.stream_late_event_drops(spark, events, f"{root}/late/w", f"{root}/late/c", lateness="1 hour")
    totals = report.agg(F.sum("n_events"), F.sum(F.coalesce("n_counted", F.lit(0))), F.sum("n_dropped_late")).first()
    staged = BankModels(load_raw_tables_from(spark, small_dir)).stg_app_events.filter(F.col("created_at").isNotNull())
    assert totals[0] == staged.count()
    closed = report.filter(F.col("status") == "closed").agg(F.sum("n_events"), F.sum("n_counted"), F.sum("n_dropped_late")).first()
    assert closed[0] == closed[1] + closed[2]
    again = streams.stream_late_event_drops(spark, events, f"{root}/late/w", f"{root}/late/c", lateness="1 hour")
    assert closed[0] > 0
    assert _rows(again) == _rows(report)


def test_copies_that_landed_during_a_stop_are_dropped(spark, tmp_path):
    def land(name, ids, second):
        rows = [(i, "u1", ts("2024-01-11T09:00:00"), 1.0, "EUR", "atm", None, "completed", "DE") for i in ids]
        spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{name}")
        for file in (tmp_path / "landing" / name).glob("part-*"):
            os.utime(file, (1_700_000_000 + second,) * 2)

    def run():
        folders = [f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint"]
        return streams.stream_deduplicated_transactions(spark, *folders, redelivery_window="2 seconds", files_per_trigger=1)

    land("first", ["t1", "t2"], 0)
    assert run().count() == 2
    # The job is away for longer than copies may take; meanwhile new rows and a copy land in time.
    time.sleep(5)
    land("second", ["t3"], 1)
    land("third", ["t2", "t4"], 2)
    assert sorted(row["transaction_id"] for row in run().collect()) == ["t1", "t2", "t3", "t4"]


def test_report_queries_bind_parameters_and_reuse_results(spark, small_dir, root):
    wh = warehouse.Warehouse(spark, f"{root}/wh-reports")
    warehouse.build_marts(wh, load_raw_tables_from(spark, small_dir)).collect()
    queries = warehouse.ReportQueries(spark)
    sql = (
        "SELECT count(*) AS total_users FROM product.dim_users "
        "WHERE array_contains(:plans, plan_type) AND array_contains(:countries, country)"
    )
    plans, countries = ["free", "smart", "metal"], ["de", "at", "es", "fr"]
    first = queries.run(sql, plans=F.array(*map(F.lit, plans)), countries=F.array(*map(F.lit, countries)))
    again = queries.run(sql, plans=F.array(*map(F.lit, plans)), countries=F.array(*map(F.lit, countries)))
    assert first is again
    expected = BankModels(load_raw_tables_from(spark, small_dir)).dim_users.filter(
        F.col("plan_type").isin(plans) & F.col("country").isin(countries)
    ).count()
    assert first.first()["total_users"] == expected
    queries.clear()


def test_compacted_updates_resume_and_match_batch(spark, small_dir, root):
    events = spark.read.parquet(f"{small_dir}/app_events.parquet").withColumn("_i", F.monotonically_increasing_id())
    tx = spark.read.parquet(f"{small_dir}/bank_transactions.parquet").withColumn("_i", F.monotonically_increasing_id())
    landing, out = f"{root}/landing-compact", f"{root}/stream-compact"

    def land(df, table, part, lo, hi):
        df.filter((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i").coalesce(1).write.parquet(
            f"{landing}/{table}/part-{part}"
        )

    half_e, half_t = events.count() // 2, tx.count() // 2
    land(events, "app_events", 0, 0, half_e)
    land(tx, "bank_transactions", 0, 0, half_t)
    def run():
        return streams.stream_user_activity(
            spark, f"{landing}/app_events/part-*", f"{landing}/bank_transactions/part-*", f"{out}/u", f"{out}/c"
        )

    run()
    through = streams.compact_versioned_updates(spark, f"{out}/u", streams.ACTIVITY_STATE_KEYS)
    assert through is not None
    land(events, "app_events", 1, half_e, 10**18)
    land(tx, "bank_transactions", 1, half_t, 10**18)
    result = run()
    batch = BankModels(load_raw_tables_from(spark, small_dir)).int_user_activity
    assert _rows(result) == _rows(batch)
    live = streams._live_versions(spark, f"{out}/u")
    assert live.filter(F.col("batch_id") < through).count() == 0
