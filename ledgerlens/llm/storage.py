"""Intermediate tables of multi-pass operators.

A pass that later passes read more than once is written as Parquet to the
folder all executors share.  That cuts the lineage as well: after an executor
is lost, a later pass reads the files again and recomputes nothing upstream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import new_run_folder


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as read from there."""
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_by(df: DataFrame, label: str, key: str, buckets: int) -> DataFrame:
    """Like ``stored``, but dealt by ``key``: joins with what is dealt alike read it without another shuffle."""
    spark = df.sparkSession
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    writer = df.repartition(buckets, key).write.option("compression", "zstd").option("path", new_run_folder(spark, label))
    writer.bucketBy(buckets, key).saveAsTable(name)
    kept = spark.table(name)
    # Only the name goes; the files stay where they are.
    spark.sql(f"DROP TABLE {name}")
    return kept


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this, each query's shuffle files go when it ends, so that passes which store their results don't add up on disk."""
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


FILTER_WORDS = 1 << 17


def likely_among(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't among ``wanted``, to shuffle less in a join that follows.

    The wanted keys set bits in a table of at most ``FILTER_WORDS`` words, which
    every executor gets.  The more keys there are, the fewer rows it keeps out; it
    never drops a wanted one.
    """

    def word(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS))

    def bit(column: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.lit(1), column), F.lit(64)).cast("int"))

    bits = wanted.groupBy(word(wanted_key).alias("_word")).agg(F.bit_or(bit(wanted_key)).alias("_bits"))
    marked = rows.withColumn("_own", word(key)).join(F.broadcast(bits), F.col("_own") == F.col("_word"))
    return marked.filter(F.col("_bits").bitwiseAND(bit(key)) != 0).select(*rows.columns)
