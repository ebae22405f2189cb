"""Column expressions shared by the models and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Signup cohort: the grouping of the retention, churn and funnel marts.
COHORT = ("signup_month", "country", "plan_type")

# Default dashboard slice: all three plans and four of the eight countries.
DEFAULT_PLANS = ("free", "smart", "metal")
DEFAULT_COUNTRIES = ("de", "at", "es", "fr")

# Engagement bands over completed transactions: 0 dormant, 1-4 low,
# 5-19 medium, 20 or more high.
ENGAGEMENT_BOUNDS = (5, 20)

# Days without activity after which a user counts as churned.
CHURN_IDLE_DAYS = 30

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up_double(x: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its binary value.

    ``F.round`` on a double rounds the shortest decimal text of the value, so
    0.575 (stored as 0.57499999...) would become 0.58.  Scaling first keeps
    the binary value in play: 100 * 23 / 4000 rounds to 0.57.
    """
    scale = float(10**digits)
    return F.round(col_of(x) * F.lit(scale), 0) / F.lit(scale)


def percent(part: Column | str, whole: Column | str, digits: int | None = 2) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(F.lit(100.0) * col_of(part).cast("double"), col_of(whole).cast("double"))
    ratio = F.when(col_of(whole) != 0, ratio)
    return ratio if digits is None else round_half_up_double(ratio, digits)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of an exact decimal sum as a double; NULL for a zero count."""
    return F.when(col_of(count) != 0, col_of(total).cast("double") / col_of(count).cast("double"))


def zero_money_sum() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def engagement_segment(n_transactions: Column | str, bounds: Sequence[int] = ENGAGEMENT_BOUNDS) -> Column:
    n = F.coalesce(col_of(n_transactions), F.lit(0))
    low, high = bounds
    return (
        F.when(n == 0, F.lit("dormant"))
        .when(n < low, F.lit("low"))
        .when(n < high, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from start to end, as a long."""
    return F.datediff(col_of(end), col_of(start)).cast("long")


def is_churned(last_active: Column | str, as_of: Column, idle_days: int = CHURN_IDLE_DAYS) -> Column:
    """1 when never active or idle for at least ``idle_days`` on ``as_of``."""
    last = col_of(last_active)
    return (
        F.when(last.isNull(), F.lit(1))
        .when(F.datediff(as_of, last) >= idle_days, F.lit(1))
        .otherwise(F.lit(0))
    )


def in_slice(plans: Sequence[str], countries: Sequence[str]) -> Column:
    """Plan and country exactly in the lists; NULL and empty lists match nothing."""
    plans = list(plans)
    countries = list(countries)
    if not plans or not countries:
        return F.lit(False)
    return F.col("plan_type").isin(plans) & F.col("country").isin(countries)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO string."""
    return F.to_date(F.lit(str(value)))


def as_timestamp(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or an ISO string."""
    return F.to_timestamp_ntz(F.lit(str(value)))


def distinct_counts_and_median(rows, keys, id_column: str, flags: dict, value: str, median_name: str):
    """Per ``keys``: distinct ids, distinct ids with each 0/1 flag set, and the exact median of ``value`` over rows.

    One pass instead of separate distinct-count and median aggregates: rows
    are first counted per (keys, id, value), a window over each id's few
    rows gives the id's flags and marks one of them, and the final
    aggregation sums the marks and takes a frequency-weighted exact median
    (NULL values skipped, repeated rows weighted by their count).
    """
    keys = list(keys)
    per_value = rows.groupBy(*keys, id_column, value).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(col_of(source)).alias(f"_{name}") for name, source in flags.items()]
    )
    per_id = Window.partitionBy(*keys, id_column)
    marked = per_value.select(
        *keys,
        value,
        "_rows",
        (F.row_number().over(per_id.orderBy(F.asc_nulls_first(value))) == 1).alias("_first"),
        *[F.max(f"_{name}").over(per_id).alias(f"_{name}") for name in flags],
    )
    return marked.groupBy(*keys).agg(
        F.count_if("_first").cast("long").alias("_ids"),
        *[F.sum(F.when(F.col("_first"), F.col(f"_{name}"))).cast("long").alias(name) for name in flags],
        F.percentile(F.col(value).cast("double"), F.lit(0.5), F.col("_rows")).alias(median_name),
    )


# Raw times have no time zone.  The functions below keep it that way: none of them depends on the session's zone.
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_seconds(time: Column) -> Column:
    """Seconds from 1970-01-01 to a time without zone, to the microsecond."""
    return (time - F.expr(_EPOCH)).cast("interval second").cast("decimal(20,6)")


def hour_start(time: Column) -> Column:
    """The beginning of the hour that holds a time without zone."""
    return F.expr(_EPOCH) + F.floor(wall_seconds(time) / 3600).cast("long") * F.expr("INTERVAL '1' HOUR")


def utc_instant(time: Column) -> Column:
    """The instant at which clocks in UTC show a time without zone."""
    return F.timestamp_micros((wall_seconds(time) * 1_000_000).cast("long"))


def utc_hour(instant: Column) -> Column:
    """The full hour that clocks in UTC show at an instant, as a time without zone."""
    return F.expr(_EPOCH) + F.floor(F.unix_micros(instant) / 3_600_000_000).cast("long") * F.expr("INTERVAL '1' HOUR")
