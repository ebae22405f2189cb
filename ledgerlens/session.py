"""Session settings for running the jobs on a cluster.

The jobs rely on adaptive execution for three things: coalescing small
shuffle partitions, splitting the partitions of very busy users in joins,
and choosing broadcast joins only after measuring the actual size of a side.
``tune`` switches those on, sizes shuffles from the input volume and keeps
streaming state in RocksDB, leaving alone anything the cluster configuration
already sets explicitly.  Apply it before a streaming query first starts: a
checkpoint keeps the state store it was created with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """SQL settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions: enough for about 256 MB each, and at least two waves
    of tasks; adaptive execution merges them back when stages turn out
    smaller.
    """
    by_size = (input_bytes or 0) // TARGET_PARTITION_BYTES
    partitions = max(2 * total_cores, int(by_size))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        # Streaming state (per user-day activity keeps every key) lives in RocksDB on local disk,
        # not on the JVM heap, and is checkpointed incrementally.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def tune(spark: SparkSession, input_bytes: int | None = None) -> dict[str, str]:
    """Apply ``recommended_settings`` where the session's configuration does not set them.

    Shuffle partitions are only ever raised above the session's number.
    """
    explicit = spark.sparkContext.getConf()
    applied = {}
    settings = recommended_settings(spark.sparkContext.defaultParallelism, input_bytes)
    partitions = "spark.sql.shuffle.partitions"
    settings[partitions] = str(max(int(settings[partitions]), int(spark.conf.get(partitions))))
    for key, value in settings.items():
        if not explicit.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
