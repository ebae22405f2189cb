"""Engagement metrics over daily activity and app events.

Per-user ordered work (streaks, growth states, rolling coverage) runs over a
user's distinct active days or months, whose number is bounded by the
calendar, so no window partition grows with a busy user's row count.  Where
raw events must be ordered per user (sessions), the ordering is split into
(user, day) pieces and stitched together through a small per-piece summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import MONEY_SUM, as_date, percent
from ledgerlens.operators.activity import active_days


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per day: distinct active users and the summed event, transaction and volume measures.

    Known (user, day) rows are unique in the activity model, so the distinct
    count is a plain row count.
    """
    known = activity.filter(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
    return known.groupBy("activity_date").agg(
        F.count(F.lit(1)).cast("long").alias("dau"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.sum("n_transactions").cast("long").alias("n_transactions"),
        F.sum("total_amount").cast(MONEY_SUM).alias("volume"),
    )


def monthly_active_users(activity: DataFrame) -> DataFrame:
    """Per month: distinct active users, mean daily active users over the month and stickiness.

    The mean over every calendar day of the month (idle days count as 0) is
    the month's number of active user-days divided by its number of days.
    """
    days = active_days(activity).withColumn("month", F.trunc("activity_date", "month"))
    monthly = days.groupBy("month").agg(
        F.count_distinct("user_id").cast("long").alias("mau"), F.count(F.lit(1)).alias("user_days")
    )
    avg_dau = F.col("user_days").cast("double") / F.dayofmonth(F.last_day("month")).cast("double")
    return monthly.select("month", "mau", avg_dau.alias("avg_dau"), (avg_dau / F.col("mau")).alias("stickiness"))


def approx_monthly_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct active users, merged map-side."""
    days = active_days(activity)
    return days.groupBy(F.trunc("activity_date", "month").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_mau")
    )


def _calendar(spark, start, end, step: str = "1 day", name: str = "day") -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end), F.expr(f"INTERVAL {step}"))).alias(name)
    )


def rolling_7day_active_users(
    activity: DataFrame, start: dt.date | str = "2023-01-01", end: dt.date | str = "2024-12-31", window_days: int = 7
) -> DataFrame:
    """For every calendar day in [start, end]: users active in the 7 days ending that day, and on that day.

    Each active day covers itself and the next six days.  Per user, consecutive
    active days give overlapping coverage, so each day only adds the part not
    covered by the user's previous active day; the resulting disjoint
    intervals become +1/-1 steps whose running sum over the (small) calendar
    is the rolling count.  This stays linear in active user-days, instead of
    copying every active day seven times.
    """
    span = window_days - 1
    days = active_days(activity).filter(F.col("activity_date").between(as_date(start), as_date(end)))
    per_user = Window.partitionBy("user_id").orderBy("activity_date")
    previous = F.lag("activity_date").over(per_user)
    covered_from = F.when(
        previous.isNull(), F.col("activity_date")
    ).otherwise(F.greatest(F.col("activity_date"), F.date_add(previous, window_days)))
    intervals = days.select(
        covered_from.alias("from_day"), F.date_add("activity_date", span).alias("to_day"), "activity_date"
    ).filter(F.col("from_day") <= F.col("to_day"))
    steps = intervals.select(F.col("from_day").alias("day"), F.lit(1).alias("step")).unionByName(
        intervals.select(F.date_add("to_day", 1).alias("day"), F.lit(-1).alias("step"))
    )
    step_totals = steps.groupBy("day").agg(F.sum("step").alias("step"))
    single = days.groupBy(F.col("activity_date").alias("day")).agg(F.count(F.lit(1)).alias("active_users_1d"))
    calendar = _calendar(activity.sparkSession, start, end)
    timeline = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # The calendar holds one row per day of the requested range, so ordering it
    # in a single partition is bounded by the range, not by the data.
    joined = calendar.join(step_totals, "day", "left").join(single, "day", "left")
    return joined.select(
        "day",
        F.sum(F.coalesce("step", F.lit(0))).over(timeline).cast("long").alias("active_users_7d"),
        F.coalesce("active_users_1d", F.lit(0)).cast("long").alias("active_users_1d"),
    )


GROWTH_COUNTS = ("active_users", "new_users", "retained_users", "resurrected_users", "churned_users")


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Monthly active users split into new, retained and resurrected, plus users lost.

    Each user's distinct active months (a handful per user) are ordered to
    find the previous and next active month.  Every user-month then
    contributes to its own month (active, and new, retained or resurrected)
    and, when the user is not active the month after, a lost user to that
    next month, so one aggregation yields all counts.  Months with nobody
    active are filled in from the per-month table itself (a row per calendar
    month, ordered in one partition), up to the latest active month.
    """
    months = (
        active_days(activity)
        .select("user_id", F.trunc("activity_date", "month").alias("month"))
        .distinct()
    )
    per_user = Window.partitionBy("user_id").orderBy("month")
    prev_month = F.lag("month").over(per_user)
    next_month = F.lead("month").over(per_user)
    marked = months.select("month", prev_month.alias("prev_month"), next_month.alias("next_month"))
    last_month = F.add_months("month", -1)
    following = F.add_months("month", 1)

    def contribution(month, active, new, retained, resurrected, churned):
        return F.struct(
            month.alias("month"),
            *[c.cast("long").alias(name) for c, name in zip((active, new, retained, resurrected, churned), GROWTH_COUNTS)],
        )

    one, zero = F.lit(1), F.lit(0)
    own = contribution(
        F.col("month"),
        one,
        F.col("prev_month").isNull(),
        F.coalesce(F.col("prev_month") == last_month, F.lit(False)),
        F.coalesce(F.col("prev_month") < last_month, F.lit(False)),
        zero,
    )
    lost = contribution(
        following,
        zero,
        F.lit(False),
        F.lit(False),
        F.lit(False),
        F.col("next_month").isNull() | (F.col("next_month") > following),
    )
    per_month = (
        marked.select(F.inline(F.array(own, lost)))
        .groupBy("month")
        .agg(*[F.sum(c).alias(c) for c in GROWTH_COUNTS])
    )
    # One row per month with any activity or loss: bounded by the calendar span.
    timeline = Window.orderBy("month")
    whole = Window.partitionBy()
    per_month = per_month.select(
        "*",
        F.lead("month").over(timeline).alias("_next"),
        F.max(F.when(F.col("active_users") > 0, F.col("month"))).over(whole).alias("_last_active"),
    )
    gap = F.when(
        F.col("_next") > F.add_months("month", 1),
        F.sequence(F.add_months("month", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    filled = F.concat(
        F.array(F.struct("month", *GROWTH_COUNTS)),
        F.transform(gap, lambda m: F.struct(m.alias("month"), *[F.lit(0).cast("long").alias(c) for c in GROWTH_COUNTS])),
    )
    rows = per_month.select(F.inline(filled), "_last_active").filter(F.col("month") <= F.col("_last_active"))
    return rows.select("month", *[F.col(c).cast("long").alias(c) for c in GROWTH_COUNTS])


def activity_streaks(activity: DataFrame) -> DataFrame:
    """Per user: active days, number of streaks, longest streak and its first day.

    Gaps and islands: along a user's ordered distinct active days, day minus
    position is constant inside a run of consecutive days.
    """
    days = active_days(activity).distinct()
    per_user = Window.partitionBy("user_id").orderBy("activity_date")
    islands = days.withColumn("island", F.date_sub("activity_date", F.row_number().over(per_user)))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("activity_date").alias("start")
    )
    best = F.min_by("start", F.struct((-F.col("length")).alias("neg_length"), F.col("start")))
    return runs.groupBy("user_id").agg(
        F.sum("length").cast("long").alias("active_days"),
        F.count(F.lit(1)).cast("long").alias("n_streaks"),
        F.max("length").cast("long").alias("longest_streak"),
        best.alias("longest_streak_start"),
    )


def support_contact_rate(staged_users: DataFrame, staged_events: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Per month and plan: active users and the share of them who opened support that month.

    A user is active in a month with any staged event or completed
    transaction dated in it (the days of the activity model); events and
    completed transactions are read once, reduced to one row per user and
    month with a support flag, then matched to the users' plans.
    """
    events = staged_events.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select(
        "user_id",
        F.trunc("event_date", "month").alias("month"),
        (F.col("event_type") == "support_opened").cast("int").alias("opened_support"),
    )
    transactions = (
        staged_transactions.filter(
            (F.col("status") == "completed") & F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .select("user_id", F.trunc("transaction_date", "month").alias("month"), F.lit(0).alias("opened_support"))
    )
    user_months = (
        events.unionByName(transactions)
        .groupBy("user_id", "month")
        .agg(F.max(F.coalesce("opened_support", F.lit(0))).alias("opened_support"))
    )
    plans = staged_users.select("user_id", "plan_type").distinct()
    counts = user_months.join(plans, "user_id").groupBy("month", "plan_type").agg(
        F.count(F.lit(1)).cast("long").alias("active_users"),
        F.sum("opened_support").cast("long").alias("support_users"),
    )
    return counts.select(
        "month", "plan_type", "active_users", "support_users", percent("support_users", "active_users").alias("support_rate")
    )


def platform_mismatch(staged_users: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Per user and registered device: events, events from another platform, and their share.

    Events are first counted per (user, trimmed platform), so the join to the
    users meets a handful of rows per user however busy the user is.
    """
    per_platform = (
        staged_events.filter(F.col("user_id").isNotNull() & F.col("platform").isNotNull())
        .groupBy("user_id", F.trim("platform").alias("platform"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    devices = staged_users.filter(F.col("user_id").isNotNull() & F.col("device_type").isNotNull()).select(
        "user_id", "device_type"
    )
    pairs = per_platform.join(devices, "user_id")
    counts = pairs.groupBy("user_id", "device_type").agg(
        F.sum("n").cast("long").alias("n_events"),
        F.sum(F.when(F.col("platform") != F.trim("device_type"), F.col("n")).otherwise(0)).cast("long").alias("n_mismatched"),
    )
    return counts.select(
        "user_id",
        "device_type",
        "n_events",
        "n_mismatched",
        (F.lit(100.0) * F.col("n_mismatched") / F.col("n_events")).alias("mismatch_share"),
    )


def app_sessions(staged_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's app events, split where two events are more than ``gap_minutes`` apart.

    Ordering all events of a user in one task would put a very busy user's
    whole history in one partition.  Instead events are shuffled once by
    (user, day), which serves both the removal of identical rows and the
    ordering inside each day: each (user, day) piece is cut into local
    sessions.  Local sessions are then ordered per user — at most a few dozen
    per day, so the ordering is bounded by the calendar, not by the event
    count — and one that starts within ``gap_minutes`` of the previous one's
    end continues it.  Events are read once and never joined back.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    events = (
        staged_events.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("piece", F.col("created_at").cast("date"))
        .repartition("user_id", "piece")
        .distinct()
        .select("user_id", "created_at", "event_type", "piece")
    )
    in_piece = Window.partitionBy("user_id", "piece").orderBy("created_at")
    prev_at = F.lag("created_at").over(in_piece)
    starts = (prev_at.isNull() | (F.col("created_at") > prev_at + gap)).cast("int")
    local = events.withColumn("starts", starts).withColumn(
        "local_session", F.sum("starts").over(in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    local_sessions = local.groupBy("user_id", "piece", "local_session").agg(
        F.min("created_at").alias("start"),
        F.max("created_at").alias("end"),
        F.count(F.lit(1)).alias("n_events"),
        F.collect_set("event_type").alias("types"),
    )
    per_user = Window.partitionBy("user_id").orderBy("start")
    prev_end = F.lag("end").over(per_user)
    opens = (prev_end.isNull() | (F.col("start") > prev_end + gap)).cast("int")
    merged = local_sessions.withColumn("opens", opens).withColumn(
        "session", F.sum("opens").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return merged.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("types")))).cast("long").alias("n_event_types"),
    ).drop("session")


def weekly_active_users(activity: DataFrame) -> DataFrame:
    """Per week (Monday first): active users, users also active the week before, and their share.

    Each user's distinct active weeks (about a hundred at most) are ordered
    to find the previous active week; last week's total is read from the
    weekly table itself (a row per active week, ordered in one partition).
    """
    weeks = active_days(activity).select("user_id", F.date_trunc("week", "activity_date").cast("date").alias("week")).distinct()
    per_user = Window.partitionBy("user_id").orderBy("week")
    marked = weeks.withColumn("prev_week", F.lag("week").over(per_user))
    counts = marked.groupBy("week").agg(
        F.count(F.lit(1)).cast("long").alias("active_users"),
        F.count_if(F.col("prev_week") == F.date_sub("week", 7)).cast("long").alias("retained_users"),
    )
    timeline = Window.orderBy("week")
    prev_active = F.when(F.lag("week").over(timeline) == F.date_sub("week", 7), F.lag("active_users").over(timeline))
    return counts.select(
        "week",
        "active_users",
        "retained_users",
        percent("retained_users", prev_active).alias("retained_share"),
    )


# Reference SQL (DuckDB) over the staged relations and int_user_activity.
KNOWN_ACTIVITY_SQL = "SELECT * FROM int_user_activity WHERE user_id IS NOT NULL AND activity_date IS NOT NULL"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT activity_date, count(DISTINCT user_id) AS dau, CAST(sum(n_events) AS BIGINT) AS n_events,
       CAST(sum(n_transactions) AS BIGINT) AS n_transactions, CAST(sum(total_amount) AS DECIMAL(28,2)) AS volume
FROM ({KNOWN_ACTIVITY_SQL}) GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH dau AS (
    SELECT activity_date, count(DISTINCT user_id) AS n FROM ({KNOWN_ACTIVITY_SQL}) GROUP BY 1
), months AS (
    SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, count(DISTINCT user_id) AS mau
    FROM ({KNOWN_ACTIVITY_SQL}) GROUP BY 1
)
SELECT m.month, m.mau,
       CAST(coalesce((SELECT sum(n) FROM dau WHERE CAST(date_trunc('month', activity_date) AS DATE) = m.month), 0) AS DOUBLE)
           / day(last_day(m.month)) AS avg_dau,
       CAST(coalesce((SELECT sum(n) FROM dau WHERE CAST(date_trunc('month', activity_date) AS DATE) = m.month), 0) AS DOUBLE)
           / day(last_day(m.month)) / m.mau AS stickiness
FROM months m
"""

ROLLING_ACTIVE_USERS_SQL = f"""
SELECT CAST(d.day AS DATE) AS day,
       (SELECT count(DISTINCT user_id) FROM ({KNOWN_ACTIVITY_SQL}) a
         WHERE a.activity_date BETWEEN CAST(d.day AS DATE) - 6 AND CAST(d.day AS DATE)) AS active_users_7d,
       (SELECT count(DISTINCT user_id) FROM ({KNOWN_ACTIVITY_SQL}) a
         WHERE a.activity_date = CAST(d.day AS DATE)) AS active_users_1d
FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) d(day)
"""

GROWTH_ACCOUNTING_SQL = f"""
WITH um AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM ({KNOWN_ACTIVITY_SQL})
), cal AS (
    SELECT CAST(m AS DATE) AS month FROM range((SELECT min(month) FROM um), (SELECT max(month) FROM um) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), firsts AS (SELECT user_id, min(month) AS first_month FROM um GROUP BY 1)
SELECT c.month,
       (SELECT count(*) FROM um WHERE um.month = c.month) AS active_users,
       (SELECT count(*) FROM firsts f WHERE f.first_month = c.month) AS new_users,
       (SELECT count(*) FROM um a JOIN um b ON a.user_id = b.user_id
         WHERE a.month = c.month AND b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)) AS retained_users,
       (SELECT count(*) FROM um a JOIN firsts f ON a.user_id = f.user_id
         WHERE a.month = c.month AND f.first_month < CAST(c.month - INTERVAL 1 MONTH AS DATE)
           AND NOT EXISTS (SELECT 1 FROM um b WHERE b.user_id = a.user_id AND b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE))) AS resurrected_users,
       (SELECT count(*) FROM um b WHERE b.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
           AND NOT EXISTS (SELECT 1 FROM um a WHERE a.user_id = b.user_id AND a.month = c.month)) AS churned_users
FROM cal c
"""

ACTIVITY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, activity_date FROM ({KNOWN_ACTIVITY_SQL})),
isl AS (SELECT user_id, activity_date, activity_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY activity_date) AS INTEGER) AS grp FROM d),
runs AS (SELECT user_id, grp, count(*) AS len, min(activity_date) AS start FROM isl GROUP BY 1, 2)
SELECT user_id, CAST(sum(len) AS BIGINT) AS active_days, count(*) AS n_streaks, max(len) AS longest_streak,
       arg_min(start, (-len, start)) AS longest_streak_start
FROM runs GROUP BY 1
"""

SUPPORT_CONTACT_RATE_SQL = f"""
WITH plans AS (SELECT DISTINCT user_id, plan_type FROM stg_users),
am AS (SELECT DISTINCT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM ({KNOWN_ACTIVITY_SQL})),
sm AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM stg_app_events
       WHERE event_type = 'support_opened' AND user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT am.month, p.plan_type, count(DISTINCT am.user_id) AS active_users,
       count(DISTINCT CASE WHEN sm.user_id IS NOT NULL THEN am.user_id END) AS support_users,
       round(100.0 * count(DISTINCT CASE WHEN sm.user_id IS NOT NULL THEN am.user_id END) / count(DISTINCT am.user_id), 2) AS support_rate
FROM am JOIN plans p ON am.user_id = p.user_id
LEFT JOIN sm ON am.user_id = sm.user_id AND am.month = sm.month
GROUP BY 1, 2
"""

PLATFORM_MISMATCH_SQL = """
SELECT e.user_id, u.device_type, count(*) AS n_events,
       count(*) FILTER (WHERE trim(e.platform) <> trim(u.device_type)) AS n_mismatched,
       100.0 * count(*) FILTER (WHERE trim(e.platform) <> trim(u.device_type)) / count(*) AS mismatch_share
FROM stg_app_events e JOIN stg_users u ON e.user_id = u.user_id
WHERE e.platform IS NOT NULL AND u.device_type IS NOT NULL
GROUP BY 1, 2
"""

APP_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM stg_app_events WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_events,
       count(DISTINCT event_type) AS n_event_types
FROM s GROUP BY user_id, sid
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', activity_date) AS DATE) AS week FROM ({KNOWN_ACTIVITY_SQL})),
c AS (SELECT week, count(*) AS active_users FROM w GROUP BY 1),
r AS (SELECT a.week, count(*) AS retained_users FROM w a JOIN w b ON a.user_id = b.user_id AND b.week = a.week - 7 GROUP BY 1)
SELECT c.week, c.active_users, coalesce(r.retained_users, 0) AS retained_users,
       round(100.0 * coalesce(r.retained_users, 0) / p.active_users, 2) AS retained_share
FROM c LEFT JOIN r ON c.week = r.week LEFT JOIN c p ON p.week = c.week - 7
"""
