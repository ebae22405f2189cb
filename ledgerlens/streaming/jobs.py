"""Structured Streaming jobs over raw exports landing as files in a folder.

Each job reads a folder with the file source (new files are picked up as
they land, in arrival order), keeps its progress in a checkpoint folder so a
restart resumes without loss or double counting, and is run here with an
``availableNow`` trigger: process everything that has landed, then stop.

Results that are revised as late rows arrive (per user-day activity, hourly
counts) are kept as additive updates: ``foreachBatch`` sums up each
micro-batch's own rows per key and appends the sums, tagged with the batch id,
into a folder of its own attempt.  Readers add up the updates of each key,
from one attempt per batch, so a micro-batch replayed after a failure is not
counted twice, and no file is ever deleted.  No key is kept in memory between
micro-batches, so a batch costs what its rows cost, however long the stream
has run.  ``compact_versioned_updates`` writes the sums so far as a snapshot, so that
readers skip the older folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY_SUM, exact_mean, hour_start, utc_hour, utc_instant, zero_money_sum
from ledgerlens.operators import staging
from ledgerlens.operators.activity import activity_inputs
from ledgerlens.sources.schemas import APP_EVENTS_SCHEMA, TRANSACTIONS_SCHEMA


def _read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


UPDATE_ATTEMPT_PREFIX = "run-"
SNAPSHOT_ATTEMPT_PREFIX = "snapshot-"


def _write_updates(out_dir: str, keys: list[str], **sums: Column):
    """A foreachBatch writer appending the batch's sums per key under batch id and attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{UPDATE_ATTEMPT_PREFIX}{uuid.uuid4().hex}"
        updates = batch.groupBy(*keys).agg(*[F.sum(column).alias(name) for name, column in sums.items()])
        updates.write.mode("errorifexists").parquet(f"{out_dir}/batch_id={batch_id}/attempt={attempt}")

    return write


def _live_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The update rows a reader needs: the newest snapshot, if any, and every batch after it.

    The snapshot folder and the newer batches are picked by their folder
    names (partition pruning), so older versions are not read again.
    """
    updates = spark.read.parquet(out_dir)
    is_snapshot = F.col("attempt").startswith(SNAPSHOT_ATTEMPT_PREFIX)
    through = updates.filter(is_snapshot).agg(F.max("batch_id")).first()[0]
    if through is None:
        return updates
    return updates.filter((F.col("batch_id") > through) | ((F.col("batch_id") == through) & is_snapshot))


def _summed_updates(live: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of every key (NULL keys form their own groups) over one attempt of each batch."""
    attempts = live.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    sums = [field for field in live.schema if field.name not in {*keys, "batch_id", "attempt"}]
    return (
        live.join(F.broadcast(attempts), ["batch_id", "attempt"])
        .groupBy(*keys)
        .agg(*[F.sum(field.name).cast(field.dataType).alias(field.name) for field in sums])
    )


def compact_versioned_updates(spark: SparkSession, out_dir: str, keys: list[str]) -> int | None:
    """Write the sums of every key as a snapshot at the newest batch id; returns that id.

    Readers then start from the snapshot and the batches after it.  Earlier
    folders stay where they are (nothing is deleted); a retention policy on
    the storage can expire them.
    """
    live = _live_versions(spark, out_dir)
    through = live.agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    attempt = f"{SNAPSHOT_ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    _summed_updates(live, keys).write.mode("errorifexists").parquet(f"{out_dir}/batch_id={through}/attempt={attempt}")
    return int(through)


ACTIVITY_STATE_KEYS = ["user_id", "activity_date", "side", "event_type"]
HOURLY_STATE_KEYS = ["window_start", "event_type", "user_id"]


def _run_available(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


# Deduplicated staged transactions ------------------------------------------------


def stream_deduplicated_transactions(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    redelivery_window: str = "2 days",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stage streamed transactions and append each transaction_id once.

    Copies are re-delivered within ``redelivery_window`` of the original's
    arrival, so the duplicate state is kept per id only for that long after
    arrival (a watermark on arrival time), which bounds it however long the
    stream runs.  Rows arrive when their file lands, by its modification time, so
    however long the job was stopped, it still knows the ids it needs.  The file
    sink's commit log makes the output exactly-once across restarts.
    """
    raw = _read_stream(spark, source_dir, TRANSACTIONS_SCHEMA, files_per_trigger)
    staged = staging.stg_transactions(raw).withColumn("arrived_at", F.col("_metadata.file_modification_time"))
    unique = staged.withWatermark("arrived_at", redelivery_window).dropDuplicatesWithinWatermark(["transaction_id"])
    query = (
        unique.drop("arrived_at")
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return spark.read.parquet(sink_dir)


# Hourly event counts ----------------------------------------------------------


def stream_hourly_event_counts(
    spark: SparkSession, source_dir: str, updates_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Count app events per hour and event type, counting late rows in their own hour.

    Each micro-batch adds its number of events per (hour, event type, user).
    Every late row counts in its own hour; with no lateness limit nothing is
    dropped.  The hourly counts and distinct users come from the summed updates.
    """
    raw = _read_stream(spark, source_dir, APP_EVENTS_SCHEMA, files_per_trigger)
    staged = staging.stg_app_events(raw).filter(F.col("created_at").isNotNull())
    events = staged.select(hour_start(F.col("created_at")).alias("window_start"), "event_type", "user_id")
    query = (
        events.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_updates(updates_dir, HOURLY_STATE_KEYS, n_events=F.lit(1)))
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return hourly_counts_from_updates(spark, updates_dir)


def hourly_counts_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    per_user = _summed_updates(_live_versions(spark, updates_dir), HOURLY_STATE_KEYS)
    hourly = per_user.groupBy("window_start", "event_type").agg(
        F.sum("n_events").cast("long").alias("n_events"), F.count("user_id").cast("long").alias("n_users")
    )
    start = F.col("window_start").cast("timestamp_ntz")
    return hourly.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_type",
        "n_events",
        "n_users",
    )


# Per user-day activity --------------------------------------------------------


def stream_user_activity(
    spark: SparkSession,
    events_dir: str,
    transactions_dir: str,
    updates_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the per user-day activity table from the event and transaction streams.

    Both streams are staged and unioned into one shape as in the batch model.
    Each micro-batch adds its sums per (user, day, side) and event type, of
    which a user-day has a handful.  No row is dropped for lateness.
    """
    events = staging.stg_app_events(_read_stream(spark, events_dir, APP_EVENTS_SCHEMA, files_per_trigger))
    transactions = staging.stg_transactions(
        _read_stream(spark, transactions_dir, TRANSACTIONS_SCHEMA, files_per_trigger)
    )
    inputs = activity_inputs(events, transactions)
    sums = {"n_events": F.col("is_event"), "n_transactions": 1 - F.col("is_event"), "total_amount": F.col("amount")}
    query = (
        inputs.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_updates(updates_dir, ACTIVITY_STATE_KEYS, **sums))
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return user_activity_from_updates(spark, updates_dir)


def user_activity_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    per_type = _summed_updates(_live_versions(spark, updates_dir), ACTIVITY_STATE_KEYS)
    activity = per_type.groupBy("user_id", "activity_date", "side").agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.count("event_type").cast("long").alias("unique_event_types"),
        F.sum("n_transactions").cast("long").alias("n_transactions"),
        F.sum("total_amount").alias("total_amount"),
    )
    return activity.select(
        "user_id",
        "activity_date",
        "n_events",
        "unique_event_types",
        "n_transactions",
        F.coalesce(F.col("total_amount").cast(MONEY_SUM), zero_money_sum()).alias("total_amount"),
        F.coalesce(exact_mean("total_amount", "n_transactions"), F.lit(0.0)).alias("avg_transaction_amount"),
        F.lit(1).alias("is_active"),
    )


# Windowed counts with a lateness limit ------------------------------------------


def stream_late_event_drops(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 day",
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Hourly event counts that close once the watermark passes, and the events that came too late.

    The watermark trails the latest event time seen by ``lateness``; an
    hour's count is final (appended) once the watermark passes its end, and
    events arriving for an hour already closed are dropped by the stateful
    operator.  The report puts the counted events of every hour next to all
    events that belong to it, so the difference is what arrived too late.

    How far the watermark got is kept in ``<sink_dir>-watermarks``, so a restart
    that finds nothing new reports the same.
    """
    raw = _read_stream(spark, source_dir, APP_EVENTS_SCHEMA, files_per_trigger)
    staged = (
        staging.stg_app_events(raw)
        .filter(F.col("created_at").isNotNull())
        .withColumn("event_time", utc_instant(F.col("created_at")))
    )
    windows = (
        staged.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_counted"))
        .select(F.col("window.start").alias("window_start"), "n_counted")
    )
    query = (
        windows.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    reached = f"{sink_dir.rstrip('/')}-watermarks"
    progress = query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark", "1970-01-01T00:00:00.000Z")
    spark.range(1).select(F.to_timestamp(F.lit(watermark)).alias("watermark")).write.mode("append").parquet(reached)
    closed_before = F.timestamp_micros(F.lit(spark.read.parquet(reached).agg(F.unix_micros(F.max("watermark"))).first()[0]))
    counted = spark.read.parquet(sink_dir)
    everything = (
        staging.stg_app_events(spark.read.schema(APP_EVENTS_SCHEMA).parquet(source_dir))
        .filter(F.col("created_at").isNotNull())
        .groupBy(F.window(utc_instant(F.col("created_at")), "1 hour").getField("start").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    joined = everything.join(counted, "window_start", "left")
    start = utc_hour(F.col("window_start"))
    closed = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")) <= closed_before
    n_counted = F.when(closed, F.coalesce("n_counted", F.lit(0))).cast("long")
    return joined.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.when(closed, F.lit("closed")).otherwise(F.lit("open")).alias("status"),
        F.col("n_events").cast("long").alias("n_events"),
        n_counted.alias("n_counted"),
        F.when(closed, F.col("n_events") - n_counted).otherwise(F.lit(0)).cast("long").alias("n_dropped_late"),
    )
