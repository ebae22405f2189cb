"""Readers for the raw exports.

The exports come as Parquet files, one per table, ``<dir>/<table>.parquet``.
They are read with the declared schemas so that no job depends on type
inference, and Catalyst can push filters and column selections into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The four raw exports as lazy DataFrames."""

    users: DataFrame
    transactions: DataFrame
    events: DataFrame
    cards: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "bank_transactions": self.transactions,
            "app_events": self.events,
            "cards": self.cards,
        }


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_raw_tables_from(spark: SparkSession, data_dir: str) -> RawTables:
    """The four raw exports stored as ``<data_dir>/<table>.parquet``."""
    return RawTables(
        users=read_parquet_table(spark, data_dir, "users"),
        transactions=read_parquet_table(spark, data_dir, "bank_transactions"),
        events=read_parquet_table(spark, data_dir, "app_events"),
        cards=read_parquet_table(spark, data_dir, "cards"),
    )
