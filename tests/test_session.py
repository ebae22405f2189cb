"""Cluster session settings."""

from __future__ import annotations

from ledgerlens.session import recommended_settings


def test_shuffle_partitions_follow_input_size_and_cores():
    small = recommended_settings(total_cores=8, input_bytes=10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = recommended_settings(total_cores=4000, input_bytes=100 * 1024**4)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024 * 1024)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
