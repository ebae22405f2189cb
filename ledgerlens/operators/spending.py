"""Spending analytics over staged transactions and the transaction fact.

All amounts stay exact decimals until a share or mean is taken.  Group-wise
totals are plain aggregations (partially combined before the shuffle); the
per-user orderings (gaps between transactions) are split into (user, day)
pieces; global orderings (concentration of volume) use bucketed prefix sums
instead of one unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY, MONEY_SUM, as_date, exact_mean, wall_seconds, zero_money_sum
from ledgerlens.functions.ranking import value_positions
from ledgerlens.operators.cohorts import months_of_groups
from ledgerlens.operators.staging import completed

# Powers-of-ten amount buckets: 0 below 1, then [1, 10) is 1 ... [1e6, 1e7) is 7, larger is 8.
AMOUNT_BUCKET_EDGES = (1, 10, 100, 1_000, 10_000, 100_000, 1_000_000, 10_000_000)


def amount_bucket():
    """Number of bucket edges at or below the amount, compared exactly on the decimal."""
    total = F.lit(0)
    for edge in AMOUNT_BUCKET_EDGES:
        total = total + F.when(F.col("amount") >= F.lit(edge), 1).otherwise(0)
    return total


def amount_histogram(staged_transactions: DataFrame) -> DataFrame:
    """Completed transactions per type and powers-of-ten amount bucket, with exact volume."""
    rows = completed(staged_transactions).withColumn("bucket", amount_bucket())
    hist = rows.groupBy("transaction_type", "bucket").agg(
        F.count(F.lit(1)).cast("long").alias("n_transactions"), F.sum("amount").cast(MONEY_SUM).alias("volume")
    )
    low = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.pow(F.lit(10), F.col("bucket") - 1))
    return hist.select(
        "transaction_type",
        F.col("bucket").cast("int").alias("bucket"),
        low.cast(MONEY).alias("bucket_low"),
        "n_transactions",
        "volume",
    )


def approx_amount_quantiles(staged_transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed amounts per type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most 1/accuracy, so a group of any size costs bounded memory.
    """
    rows = completed(staged_transactions)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("transaction_type").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return agg.select("transaction_type", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def transaction_status_mix(staged_transactions: DataFrame) -> DataFrame:
    """Transactions per month, type and status with each status's share of its month and type."""
    counts = staged_transactions.groupBy("transaction_month", "transaction_type", "status").agg(
        F.count(F.lit(1)).cast("long").alias("n_transactions"), F.sum("amount").cast(MONEY_SUM).alias("volume")
    )
    # The window runs over the grouped rows: a handful of statuses per month and type.
    per_type = Window.partitionBy("transaction_month", "transaction_type")
    return counts.withColumn(
        "share_of_type", F.lit(100.0) * F.col("n_transactions") / F.sum("n_transactions").over(per_type)
    )


def currency_volume(staged_transactions: DataFrame) -> DataFrame:
    """Completed transactions and volume per month and (unconverted) currency."""
    return completed(staged_transactions).groupBy("transaction_month", "currency").agg(
        F.count(F.lit(1)).cast("long").alias("n_transactions"), F.sum("amount").cast(MONEY_SUM).alias("volume")
    )


def merchant_category_volume(staged_transactions: DataFrame) -> DataFrame:
    """Completed card payments per month and merchant category: count, volume, payers and mean."""
    rows = completed(staged_transactions).filter(F.col("transaction_type") == "payment")
    agg = rows.groupBy("transaction_month", "merchant_category").agg(
        F.count(F.lit(1)).cast("long").alias("n_transactions"),
        F.sum("amount").cast(MONEY_SUM).alias("volume"),
        F.count_distinct("user_id").cast("long").alias("n_users"),
    )
    return agg.withColumn("avg_amount", exact_mean("volume", "n_transactions"))


def user_monthly_spend(staged_transactions: DataFrame) -> DataFrame:
    """Each user's completed volume per month with the running total to date.

    The running total orders a user's months, at most one row per calendar
    month, so the window stays small for the busiest user.
    """
    monthly = (
        completed(staged_transactions)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "transaction_month")
        .agg(F.count(F.lit(1)).cast("long").alias("n_transactions"), F.sum("amount").cast(MONEY_SUM).alias("volume"))
    )
    to_date = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("transaction_month")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.withColumn("cumulative_volume", F.sum("volume").over(to_date).cast(MONEY_SUM))


def inter_transaction_gaps(staged_transactions: DataFrame) -> DataFrame:
    """Per user: completed transactions, mean and longest gap in days between consecutive ones.

    The mean gap telescopes to (last - first) / (n - 1).  The longest gap is
    the larger of the gaps inside each (user, day) piece and the gaps between
    a piece's first transaction and the previous piece's last one, so a busy
    user's history is never ordered in a single task.
    """
    rows = (
        completed(staged_transactions)
        .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("piece", F.col("created_at").cast("date"))
        .repartition("user_id", "piece")
        .distinct()
        .select("user_id", "created_at", "piece")
        .withColumn("t", wall_seconds(F.col("created_at")).cast("double"))
    )
    in_piece = Window.partitionBy("user_id", "piece").orderBy("t")
    local = rows.withColumn("gap", F.col("t") - F.lag("t").over(in_piece))
    pieces = local.groupBy("user_id", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max("gap").alias("max_local")
    )
    per_user = Window.partitionBy("user_id").orderBy("piece")
    pieces = pieces.withColumn("entry_gap", F.col("first_t") - F.lag("last_t").over(per_user))
    per = pieces.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_transactions"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.max(F.greatest("max_local", "entry_gap")).alias("max_gap"),
    )
    day = F.lit(86_400.0)
    return per.select(
        "user_id",
        "n_transactions",
        F.when(F.col("n_transactions") > 1, (F.col("last_t") - F.col("first_t")) / day / (F.col("n_transactions") - 1)).alias(
            "mean_gap_days"
        ),
        F.when(F.col("n_transactions") > 1, F.col("max_gap") / day).alias("max_gap_days"),
    )


def pareto_volume_share(staged_transactions: DataFrame, top_percents=(1, 10, 50)) -> DataFrame:
    """Share of completed volume held by the top 1%, 10% and 50% of users by volume.

    Users' volumes are ranked without a global sort: ``value_positions``
    gives, per distinct volume, how many users lie above it, and each value
    contributes to a top-k sum the part of its users that fall inside the top k.
    """
    per_user = (
        completed(staged_transactions)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("v"))
    )
    positions = value_positions(per_user, [], "v")
    cuts = positions.select(
        "v",
        "n_at",
        "n_above",
        "n_group",
        F.explode(F.array(*[F.lit(p) for p in top_percents])).alias("top_percent"),
    ).withColumn("k", F.ceil(F.col("n_group") * F.col("top_percent") / F.lit(100)))
    inside = F.least(F.greatest(F.col("k") - F.col("n_above"), F.lit(0)), F.col("n_at"))
    agg = cuts.groupBy("top_percent").agg(
        F.max("k").cast("long").alias("n_users"),
        F.sum(F.col("v") * inside).alias("top_volume"),
        F.sum(F.col("v") * F.col("n_at")).alias("total_volume"),
    )
    return agg.select(
        F.col("top_percent").cast("int").alias("top_percent"),
        "n_users",
        (F.lit(100.0) * F.col("top_volume").cast("double") / F.col("total_volume").cast("double")).alias("volume_share"),
    )


def monthly_revenue_per_user(
    staged_users: DataFrame, staged_transactions: DataFrame, last_month: dt.date | str = "2024-12-01"
) -> DataFrame:
    """Completed volume per signed-up user for each month, country and plan, idle users included.

    Transactions are summed per user and month before they meet the user's groups.
    """
    group, last = ("country", "plan_type"), as_date(last_month)
    users = (
        staged_users.filter(F.col("signup_month") <= last)
        .groupBy(*group, "user_id")
        .agg(F.min("signup_month").alias("month"))
    )
    spent = (
        completed(staged_transactions)
        .filter(F.col("transaction_month") <= last)
        .groupBy("user_id", F.col("transaction_month"))
        .agg(F.sum("amount").alias("revenue"))
    )
    revenue = users.join(spent, "user_id").filter("transaction_month >= month").select(*group, F.col("transaction_month").alias("month"), "revenue")
    months = months_of_groups(users, group, last).unionByName(revenue, allowMissingColumns=True).groupBy(*group, "month")
    so_far = Window.partitionBy(*group).orderBy("month")
    history = months.agg(F.sum("users").alias("users"), F.coalesce(F.sum("revenue").cast(MONEY_SUM), zero_money_sum()).alias("revenue"))
    return history.select("month", *group, F.sum("users").over(so_far).alias("users"), "revenue").withColumn(
        "revenue_per_user", exact_mean("revenue", "users")
    )


def volume_rollup(transactions_fact: DataFrame) -> DataFrame:
    """Completed volume by month, country and plan with subtotals and a grand total.

    The finest level is aggregated first; the rollup (which copies each input
    row once per level) then runs over that small result instead of over
    every transaction.
    """
    finest = (
        transactions_fact.filter(F.col("status") == "completed")
        .groupBy("transaction_month", "country", "plan_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    rolled = finest.rollup("transaction_month", "country", "plan_type").agg(
        F.grouping_id().alias("gid"), F.sum("n").cast("long").alias("n_transactions"), F.sum("v").cast(MONEY_SUM).alias("volume")
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "transaction_month", "country", "plan_type", "n_transactions", "volume"
    )


# Reference SQL (DuckDB) over the staged relations and the transaction fact.
COMPLETED_SQL = "SELECT * FROM stg_transactions WHERE status = 'completed'"

def notification_response(staged_events: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Per month, what users spent in the 24 hours before and after they clicked a notification.

    No click is joined with its transactions.  Each looks at running totals at
    three moments: its own, and the same time a day earlier and a day later.  So
    the work grows with clicks and transactions, not with pairs of them, and a
    task orders no more than one user's day.
    """
    clicks = (
        staged_events.filter("event_type = 'notification_clicked' AND user_id IS NOT NULL AND created_at IS NOT NULL")
        .select("user_id", F.col("created_at").alias("clicked_at"))
        .distinct()
    )
    looks = clicks.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(
        "at", F.col("clicked_at") + F.make_dt_interval(F.col("shift"))
    )
    paid = completed(staged_transactions).filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    spent = paid.select("user_id", F.col("created_at").alias("at"), F.lit(1).alias("n"), "amount")
    rows = looks.unionByName(spent, allowMissingColumns=True).withColumn("day", F.col("at").cast("date"))
    whole_day = Window.partitionBy("user_id", "day")
    # Looks come before transactions of the same moment, which count as spent after the click.
    earlier = whole_day.orderBy("at", F.col("shift").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def spans(column: str) -> list:
        so_far, in_all = F.coalesce(F.sum(column).over(earlier), F.lit(0)), F.coalesce(F.sum(column).over(whole_day), F.lit(0))
        before = F.when(F.col("shift") == -1, in_all - so_far).when(F.col("shift") == 0, so_far).otherwise(0)
        after = F.when(F.col("shift") == 1, so_far).when(F.col("shift") == 0, in_all - so_far).otherwise(0)
        return [before, after]

    names = ("n_before", "n_after", "volume_before", "volume_after")
    seen = rows.select("user_id", "clicked_at", *[c.alias(name) for c, name in zip(spans("n") + spans("amount"), names, strict=True)])
    per_click = seen.filter("clicked_at IS NOT NULL").groupBy("user_id", "clicked_at").agg(*[F.sum(name).alias(name) for name in names])
    return per_click.groupBy(F.trunc(F.col("clicked_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("n_after") > 0).alias("clicks_followed"),
        *[F.sum(name).cast("long").alias(name) for name in names[:2]],
        *[F.sum(name).cast(MONEY_SUM).alias(name) for name in names[2:]],
    )


AMOUNT_HISTOGRAM_SQL = f"""
SELECT transaction_type, bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE pow(10, bucket - 1) END AS DECIMAL(18,2)) AS bucket_low,
       count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
FROM (SELECT *, CAST(CASE WHEN amount < 1 THEN 0 WHEN amount >= 10000000 THEN 8
                          ELSE floor(log10(amount)) + 1 END AS INTEGER) AS bucket FROM ({COMPLETED_SQL}))
GROUP BY 1, 2
"""

TRANSACTION_STATUS_MIX_SQL = """
SELECT transaction_month, transaction_type, status, count(*) AS n_transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS volume,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY transaction_month, transaction_type) AS share_of_type
FROM stg_transactions GROUP BY 1, 2, 3
"""

CURRENCY_VOLUME_SQL = f"""
SELECT transaction_month, currency, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
FROM ({COMPLETED_SQL}) GROUP BY 1, 2
"""

MERCHANT_CATEGORY_VOLUME_SQL = f"""
SELECT transaction_month, merchant_category, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume,
       count(DISTINCT user_id) AS n_users, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM ({COMPLETED_SQL}) WHERE transaction_type = 'payment' GROUP BY 1, 2
"""

USER_MONTHLY_SPEND_SQL = f"""
SELECT user_id, transaction_month, n_transactions, volume,
       CAST(sum(volume) OVER (PARTITION BY user_id ORDER BY transaction_month NULLS FIRST ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS cumulative_volume
FROM (SELECT user_id, transaction_month, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
      FROM ({COMPLETED_SQL}) WHERE user_id IS NOT NULL GROUP BY 1, 2)
"""

INTER_TRANSACTION_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({COMPLETED_SQL}) WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT user_id, epoch_us(created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)) / 86400000000.0 AS gap FROM r)
SELECT user_id, count(*) AS n_transactions, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days FROM g GROUP BY 1
"""

PARETO_VOLUME_SHARE_SQL = f"""
WITH v AS (SELECT user_id, sum(amount) AS v FROM ({COMPLETED_SQL}) WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT v, row_number() OVER (ORDER BY v DESC) AS rn, count(*) OVER () AS n FROM v),
p AS (SELECT * FROM (VALUES (1), (10), (50)) t(top_percent))
SELECT p.top_percent, CAST(ceil(max(r.n) * p.top_percent / 100.0) AS BIGINT) AS n_users,
       100.0 * CAST(sum(CASE WHEN r.rn <= ceil(r.n * p.top_percent / 100.0) THEN r.v ELSE 0 END) AS DOUBLE)
             / CAST(sum(r.v) AS DOUBLE) AS volume_share
FROM r, p GROUP BY 1
"""

VOLUME_ROLLUP_SQL = """
SELECT CAST(3 - grouping(transaction_month) - grouping(country) - grouping(plan_type) AS INTEGER) AS level,
       transaction_month, country, plan_type, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS volume
FROM fct_transactions WHERE status = 'completed'
GROUP BY ROLLUP (transaction_month, country, plan_type)
"""

MONTHLY_REVENUE_PER_USER_SQL = """
members AS (
    SELECT country, plan_type, user_id, min(signup_date) AS signup_date FROM stg_users WHERE signup_date IS NOT NULL GROUP BY ALL
),
group_months AS (
    SELECT country, plan_type, CAST(unnest(generate_series(min(date_trunc('month', signup_date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM members GROUP BY country, plan_type
),
spent AS (SELECT user_id, transaction_month, sum(amount) AS amount FROM stg_transactions WHERE status = 'completed' GROUP BY ALL),
monthly_revenue_per_user AS (
    SELECT month, g.country, g.plan_type, count(*) AS users, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
           CAST(revenue AS DOUBLE) / users AS revenue_per_user
    FROM group_months g
    JOIN members m ON g.country IS NOT DISTINCT FROM m.country AND g.plan_type IS NOT DISTINCT FROM m.plan_type AND signup_date <= last_day(month)
    LEFT JOIN spent s ON s.user_id = m.user_id AND transaction_month = month
    GROUP BY month, g.country, g.plan_type
)
"""

NOTIFICATION_RESPONSE_SQL = """
WITH clicks AS (
    SELECT DISTINCT user_id, created_at AS clicked_at FROM stg_app_events
    WHERE event_type = 'notification_clicked' AND user_id IS NOT NULL AND created_at IS NOT NULL
),
near AS (
    SELECT c.user_id, c.clicked_at, t.amount, t.created_at >= c.clicked_at AS is_after
    FROM clicks c LEFT JOIN stg_transactions t ON t.user_id = c.user_id AND t.status = 'completed'
     AND t.created_at >= c.clicked_at - INTERVAL 24 HOUR AND t.created_at < c.clicked_at + INTERVAL 24 HOUR
)
SELECT CAST(date_trunc('month', clicked_at) AS DATE) AS month, count(DISTINCT (user_id, clicked_at)) AS clicks,
       count(DISTINCT CASE WHEN is_after THEN (user_id, clicked_at) END) AS clicks_followed,
       count(*) FILTER (WHERE NOT is_after) AS n_before, count(*) FILTER (WHERE is_after) AS n_after,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_after), 0) AS DECIMAL(28,2)) AS volume_before,
       CAST(coalesce(sum(amount) FILTER (WHERE is_after), 0) AS DECIMAL(28,2)) AS volume_after
FROM near GROUP BY 1
"""
