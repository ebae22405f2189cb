"""Ranks within large groups without sorting a whole group in one task.

A window ``PARTITION BY country ORDER BY value`` sends every row of a country
to one task; with a country holding a third of all users that task sorts a
third of the table.  Rank and percentile only need, per group, how many rows
lie strictly above and strictly below each value.  Those counts come from

1. counts per distinct value (an aggregation, combined map-side),
2. an order-preserving coarse bucket of the value (a fixed function of the
   value: about 16 buckets per doubling, signed), whose per-bucket totals form
   a small table with a prefix sum per group, and
3. a prefix sum inside each (group, bucket), whose size is bounded by the
   number of distinct values in a narrow value range, not by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 16


def order_bucket(value: Column) -> Column:
    """Monotone non-decreasing integer bucket of a numeric value."""
    v = value.cast("double")
    up = F.floor(F.log2(v + F.lit(1.0)) * F.lit(float(BUCKETS_PER_DOUBLING)))
    down = -F.floor(F.log2(-v + F.lit(1.0)) * F.lit(float(BUCKETS_PER_DOUBLING))) - F.lit(1)
    return F.when(v >= 0, up).otherwise(down).cast("long")


def value_positions(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per (keys, value): rows at it, strictly below it and strictly above it in its group.

    Output columns: ``keys``, ``value``, ``n_at``, ``n_below``, ``n_above``,
    ``n_group``.  NULL key values form their own groups; NULL values are
    ordered first (they are never ``>`` or ``<`` a number, so callers that
    need them should filter them first).
    """
    keys = list(keys)
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_at"))
    counts = counts.withColumn("bucket", order_bucket(F.col(value)))
    buckets = counts.groupBy(*keys, "bucket").agg(F.sum("n_at").alias("n_bucket"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("n_bucket").over(earlier), F.lit(0)).alias("n_before_bucket"),
        F.sum("n_bucket").over(group).alias("n_group"),
    )
    inside = Window.partitionBy(*keys, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("n_below_in_bucket", F.coalesce(F.sum("n_at").over(inside), F.lit(0)))
    prefix = buckets.select(
        *[F.col(k).alias(f"_bucket_key_{i}") for i, k in enumerate(keys)],
        F.col("bucket").alias("_bucket"),
        "n_before_bucket",
        "n_group",
    )
    joined = local.join(
        prefix,
        [local[k].eqNullSafe(prefix[f"_bucket_key_{i}"]) for i, k in enumerate(keys)]
        + [local["bucket"] == prefix["_bucket"]],
    )
    n_below = F.col("n_before_bucket") + F.col("n_below_in_bucket")
    return joined.select(
        *keys,
        value,
        "n_at",
        n_below.alias("n_below"),
        (F.col("n_group") - n_below - F.col("n_at")).alias("n_above"),
        "n_group",
    )
