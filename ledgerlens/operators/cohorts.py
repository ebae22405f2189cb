"""Cohort marts of verified users: exact-day retention, churn snapshot and the
monthly retention curve.

Distinct user counts per cohort are taken in two steps (first per cohort and
user, then per cohort) instead of several ``count(DISTINCT ...)`` in one
aggregate, which Spark would plan with an ``Expand`` copying every row once
per distinct expression.  Retention probes only the three target days of each
user with an equi-join on (user_id, date), so the join output grows with the
number of users, not with their active days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import (
    CHURN_IDLE_DAYS,
    COHORT,
    as_date,
    is_churned,
    percent,
)
from ledgerlens.operators.activity import active_days

RETENTION_DAYS = (1, 7, 30)


def verified_users(staged_users: DataFrame) -> DataFrame:
    """Staged users whose identity check is exactly 'verified'."""
    return staged_users.filter(F.col("kyc_status") == "verified")


def fct_retention(staged_users: DataFrame, activity: DataFrame, days=RETENTION_DAYS) -> DataFrame:
    """Per signup cohort of verified users: size and users active on exactly day N.

    Day N is the calendar day signup_date + N.  Users too new to reach day N
    or never active stay in the denominator.
    """
    days = tuple(days)
    users = verified_users(staged_users).select(*COHORT, "user_id", "signup_date")
    probes = users.select(
        *COHORT,
        "user_id",
        F.explode(F.array(*[F.lit(n) for n in days])).alias("day_number"),
        "signup_date",
    ).withColumn("probe_date", F.date_add("signup_date", F.col("day_number")))
    # Every user row keeps its probes (left join), so users never active still count in the cohort.
    hits = active_days(activity).select("user_id", F.col("activity_date").alias("probe_date"), F.lit(1).alias("hit"))
    probed = probes.join(hits, ["user_id", "probe_date"], "left")
    per_user = probed.groupBy(*COHORT, "user_id").agg(
        *[F.max(F.when((F.col("day_number") == n) & F.col("hit").isNotNull(), 1).otherwise(0)).alias(f"d{n}") for n in days]
    )
    counts = per_user.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"d{n}").cast("long").alias(f"retained_d{n}") for n in days],
    )
    return counts.select(
        *COHORT,
        "cohort_size",
        *[f"retained_d{n}" for n in days],
        *[percent(f"retained_d{n}", "cohort_size").alias(f"retention_rate_d{n}") for n in days],
    )


def last_activity(activity: DataFrame) -> DataFrame:
    """Latest active date per known user."""
    return (
        activity.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("activity_date").alias("last_active_date"))
    )


def fct_churn(
    staged_users: DataFrame,
    activity: DataFrame,
    as_of: dt.date | str,
    idle_days: int = CHURN_IDLE_DAYS,
) -> DataFrame:
    """Share of each verified signup cohort that is churned on ``as_of``.

    Churned means never active, or idle for at least ``idle_days``.  Activity
    after ``as_of`` is not hidden; it gives a negative gap, so not churned.
    This is a snapshot by signup cohort, not a monthly rate.
    """
    users = verified_users(staged_users).select(*COHORT, "user_id")
    flagged = users.join(last_activity(activity), "user_id", "left").withColumn(
        "is_churned", is_churned("last_active_date", as_date(as_of), idle_days)
    )
    per_user = flagged.groupBy(*COHORT, "user_id").agg(F.max("is_churned").alias("is_churned"))
    counts = per_user.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("is_churned").cast("long").alias("churned_users"),
    )
    return counts.select(
        *COHORT, "total_users", "churned_users", percent("churned_users", "total_users").alias("churn_rate")
    )


def idle_spells(activity: DataFrame, idle_days: int = CHURN_IDLE_DAYS) -> DataFrame:
    """When each known user was idle: ``idle_from`` (``idle_days`` after an active day) to ``idle_until``, the next one.

    The spell before the first active day has no beginning, the last one no end.
    """
    days = active_days(activity)
    next_day = F.lead("activity_date").over(Window.partitionBy("user_id").orderBy("activity_date"))
    after = days.select("user_id", F.date_add("activity_date", idle_days).alias("idle_from"), next_day.alias("idle_until"))
    before = days.groupBy("user_id").agg(F.lit(None).cast("date").alias("idle_from"), F.min("activity_date").alias("idle_until"))
    return after.filter("idle_until IS NULL OR idle_until > idle_from").unionByName(before)


def months_of_groups(users: DataFrame, group: tuple[str, ...], last) -> DataFrame:
    """Every month from a group's first signup to ``last``: ``month`` and, where any, rows of ``users`` signed up in it."""
    first = users.groupBy(*group).agg(F.min("month").alias("first"))
    months = first.select(*group, F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.withColumn("users", F.lit(0)).unionByName(users.select(*group, "month", F.lit(1).alias("users")))


def monthly_churn_history(
    staged_users: DataFrame,
    activity: DataFrame,
    last_month: dt.date | str = "2024-12-01",
    idle_days: int = CHURN_IDLE_DAYS,
) -> DataFrame:
    """Churn rate of verified users per country and plan as it stood at the end of each month.

    A user's active days leave idle spells: from ``idle_days`` after one active
    day up to the next, and before the first.  Each spell starts and stops
    counting in one month, so a group's history is a running sum of those
    steps over its months, and activity after a month never changes it.
    """
    group, last = ("country", "plan_type"), as_date(last_month)
    users = (
        verified_users(staged_users)
        .filter(F.col("signup_date").isNotNull())
        .groupBy(*group, "user_id")
        .agg(F.min("signup_date").alias("signup_date"))
        .withColumn("month", F.trunc("signup_date", "month"))
        .filter(F.col("month") <= last)
    )
    # Users who were never active have no spell to join: both ends stay open.
    idle = users.join(idle_spells(activity, idle_days), "user_id", "left").select(
        *group,
        F.trunc(F.greatest("signup_date", "idle_from"), "month").alias("start"),
        F.trunc("idle_until", "month").alias("stop"),
    )
    steps = idle.filter("stop IS NULL OR start < stop").select(
        *group, F.inline(F.array(*[F.struct(F.col(c).alias("month"), F.lit(n).alias("churned")) for c, n in (("start", 1), ("stop", -1))]))
    )
    changes = months_of_groups(users, group, last).unionByName(steps.filter(F.col("month") <= last), allowMissingColumns=True)
    so_far = Window.partitionBy(*group).orderBy("month")
    history = changes.groupBy(*group, "month").agg(F.sum("users").alias("users"), F.sum("churned").alias("churned")).select(
        F.last_day("month").alias("month_end"),
        *group,
        F.sum("users").over(so_far).alias("total_users"),
        F.coalesce(F.sum("churned").over(so_far), F.lit(0)).alias("churned_users"),
    )
    return history.withColumn("churn_rate", percent("churned_users", "total_users"))


def time_to_churn_curve(
    staged_users: DataFrame, activity: DataFrame, end: dt.date | str = "2024-12-31", idle_days: int = CHURN_IDLE_DAYS
) -> DataFrame:
    """Share of verified users of each plan not yet churned so many days after signup (Kaplan and Meier's estimate).

    A user churns when first idle for ``idle_days``, signup counting as
    activity.  Those who haven't churned by ``end`` count as at risk for as
    long as they were followed, and no longer.
    """
    end = as_date(end)
    users = (
        verified_users(staged_users)
        .filter(F.col("signup_date") <= end)
        .groupBy("user_id", "plan_type")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    spells = users.join(idle_spells(activity, idle_days), "user_id", "left")
    idle_on = F.greatest(F.date_add("signup_date", idle_days), "idle_from")
    churned_on = F.when((F.col("idle_until").isNull() | (F.col("idle_until") > idle_on)) & (idle_on <= end), idle_on)
    exits = spells.groupBy("user_id", "plan_type", "signup_date").agg(F.min(churned_on).alias("churned_on"))
    days = exits.groupBy(
        "plan_type", F.datediff(F.coalesce("churned_on", end), "signup_date").cast("long").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("churned_on").alias("churned"))
    by_day = Window.partitionBy("plan_type").orderBy("day")
    at_risk = F.sum("n").over(Window.partitionBy("plan_type").orderBy(F.desc("day")))
    return (
        days.withColumn("at_risk", at_risk)
        .filter("churned > 0")
        .select("plan_type", "day", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(by_day).alias("still_active"))
    )


def cohort_retention_curve(
    staged_users: DataFrame,
    activity: DataFrame,
    last_month: dt.date | str = "2024-12-01",
    max_month_number: int = 23,
) -> DataFrame:
    """Share of each verified signup-month cohort active in each later month.

    Activity is first reduced to one row per user and active month (with the
    month's last active day, which tells whether any activity of the signup
    month falls on or after the signup day); each user row is then matched to
    the months of its own activity, so the join emits at most one row per user
    row and active month.  Every cohort gets a row for each month number up to
    ``last_month``, with 0 where nobody was active.
    """
    user_rows = (
        verified_users(staged_users)
        .filter(F.col("signup_month").isNotNull())
        .select("signup_month", "user_id", "signup_date")
        .distinct()
    )
    active_months = (
        active_days(activity)
        .groupBy("user_id", F.trunc("activity_date", "month").alias("active_month"))
        .agg(F.max("activity_date").alias("last_active_day"))
    )
    month_number = F.months_between("active_month", "signup_month").cast("int")
    hits = (
        user_rows.join(active_months, "user_id")
        .filter(F.col("last_active_day") >= F.col("signup_date"))
        .withColumn("month_number", month_number)
        .filter((F.col("month_number") >= 0) & (F.col("month_number") <= max_month_number))
        .filter(F.col("active_month") <= as_date(last_month))
        .select("signup_month", "month_number", "user_id")
        .distinct()
        .groupBy("signup_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = (
        user_rows.select("signup_month", "user_id")
        .distinct()
        .groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    grid = sizes.select(
        "signup_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.lit(max_month_number))).alias("month_number"),
    ).filter(F.add_months("signup_month", F.col("month_number")) <= as_date(last_month))
    return grid.join(hits, ["signup_month", "month_number"], "left").select(
        "signup_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        percent(F.coalesce("active_users", F.lit(0)), "cohort_size").alias("retention_rate"),
    )


def approx_cohort_retention(staged_users: DataFrame, activity: DataFrame, log_registers: int = 16) -> DataFrame:
    """Cohort retention with sketched distinct counts.

    The cohort key set is exact.  The counts are sketches merged map-side,
    so the exact version's per-(cohort, user) aggregation level disappears:
    one aggregation over the user and probe rows.  A small cohort's sketch is
    a short list of hashes and nearly exact; a large one's has a fixed size,
    and a standard error of 0.4 % at 2 to the 16 registers.
    """
    days = RETENTION_DAYS
    users = verified_users(staged_users).select(*COHORT, "user_id", "signup_date")
    probes = users.select(
        *COHORT,
        "user_id",
        F.explode(F.array(*[F.lit(n) for n in days])).alias("day_number"),
        "signup_date",
    ).withColumn("probe_date", F.date_add("signup_date", F.col("day_number")))
    hits = active_days(activity).select("user_id", F.col("activity_date").alias("probe_date"), F.lit(1).alias("hit"))
    probed = probes.join(hits, ["user_id", "probe_date"], "left")
    hit_on = {n: F.when((F.col("day_number") == n) & F.col("hit").isNotNull(), F.col("user_id")) for n in days}

    def distinct(users: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(users, F.lit(log_registers)))

    counts = probed.groupBy(*COHORT).agg(
        distinct("user_id").alias("cohort_size"), *[distinct(hit_on[n]).alias(f"retained_d{n}") for n in days]
    )
    return counts.select(
        *COHORT,
        F.col("cohort_size").cast("long").alias("cohort_size"),
        *[F.col(f"retained_d{n}").cast("long").alias(f"retained_d{n}") for n in days],
        *[percent(f"retained_d{n}", "cohort_size").alias(f"retention_rate_d{n}") for n in days],
    )


RETENTION_CURVE_SQL = """
cohort_users AS (
    SELECT DISTINCT signup_month, user_id, signup_date FROM stg_users
    WHERE kyc_status = 'verified' AND signup_month IS NOT NULL
),
cohort_sizes AS (SELECT signup_month, count(DISTINCT user_id) AS cohort_size FROM cohort_users GROUP BY 1),
user_days AS (
    SELECT DISTINCT user_id, activity_date FROM int_user_activity
    WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
),
curve_hits AS (
    SELECT c.signup_month,
           datediff('month', c.signup_month, CAST(date_trunc('month', d.activity_date) AS DATE)) AS month_number,
           count(DISTINCT c.user_id) AS active_users
    FROM cohort_users c JOIN user_days d ON c.user_id = d.user_id
    WHERE d.activity_date >= c.signup_date AND d.activity_date < DATE '2025-01-01'
      AND datediff('month', c.signup_month, CAST(date_trunc('month', d.activity_date) AS DATE)) BETWEEN 0 AND 23
    GROUP BY 1, 2
),
grid AS (
    SELECT s.signup_month, CAST(k.k AS INTEGER) AS month_number, s.cohort_size
    FROM cohort_sizes s CROSS JOIN range(0, 24) k(k)
    WHERE s.signup_month + to_months(CAST(k.k AS INTEGER)) <= DATE '2024-12-01'
),
cohort_retention_curve AS (
    SELECT g.signup_month, g.month_number, CAST(g.cohort_size AS BIGINT) AS cohort_size,
           CAST(coalesce(h.active_users, 0) AS BIGINT) AS active_users,
           round(100.0 * coalesce(h.active_users, 0) / g.cohort_size, 2) AS retention_rate
    FROM grid g LEFT JOIN curve_hits h ON g.signup_month = h.signup_month AND g.month_number = h.month_number
)
"""

MONTHLY_CHURN_HISTORY_SQL = """
days AS (
    SELECT user_id, event_date AS active_day FROM stg_app_events
    UNION SELECT user_id, transaction_date FROM stg_transactions WHERE status = 'completed'
),
members AS (
    SELECT country, plan_type, user_id, min(signup_date) AS signup_date FROM stg_users
    WHERE kyc_status = 'verified' AND signup_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT last_day(CAST(unnest(generate_series(min(date_trunc('month', signup_date)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM members
),
latest AS (
    SELECT month_end, country, plan_type, m.user_id, max(active_day) AS active_day
    FROM members m JOIN months ON signup_date <= month_end
    LEFT JOIN days d ON d.user_id = m.user_id AND active_day <= month_end GROUP BY ALL
),
monthly_churn_history AS (
    SELECT month_end, country, plan_type, count(*) AS total_users,
           count_if(active_day IS NULL OR month_end - active_day >= 30) AS churned_users,
           round(100.0 * churned_users / total_users, 2) AS churn_rate
    FROM latest GROUP BY month_end, country, plan_type
)
"""

TIME_TO_CHURN_CURVE_SQL = """
days AS (
    SELECT user_id, event_date AS active_day FROM stg_app_events
    UNION SELECT user_id, transaction_date FROM stg_transactions WHERE status = 'completed'
),
members AS (
    SELECT user_id, plan_type, min(signup_date) AS signup_date FROM stg_users
    WHERE kyc_status = 'verified' AND signup_date <= DATE '2024-12-31' GROUP BY ALL
),
followed AS (
    SELECT user_id, plan_type, signup_date, signup_date AS active_day FROM members
    UNION SELECT m.user_id, plan_type, signup_date, active_day FROM members m JOIN days d ON m.user_id = d.user_id
    WHERE active_day BETWEEN signup_date AND DATE '2024-12-31'
),
gaps AS (
    SELECT *, lead(active_day) OVER (PARTITION BY user_id, plan_type ORDER BY active_day) AS next_day FROM followed
),
exits AS (
    SELECT user_id, plan_type, signup_date,
           min(CASE WHEN active_day + 30 <= DATE '2024-12-31' AND (next_day IS NULL OR next_day > active_day + 30) THEN active_day + 30 END) AS churned_on
    FROM gaps GROUP BY ALL
),
exit_days AS (
    SELECT plan_type, coalesce(churned_on, DATE '2024-12-31') - signup_date AS day, churned_on IS NOT NULL AS is_churn FROM exits
),
curve AS (
    SELECT a.plan_type, a.day, count(*) AS at_risk,
           (SELECT count(*) FROM exit_days c WHERE is_churn AND c.day = a.day AND c.plan_type IS NOT DISTINCT FROM a.plan_type) AS churned
    FROM (SELECT DISTINCT plan_type, day FROM exit_days WHERE is_churn) a
    JOIN exit_days b ON b.day >= a.day AND b.plan_type IS NOT DISTINCT FROM a.plan_type GROUP BY a.plan_type, a.day
),
time_to_churn_curve AS (
    SELECT plan_type, day, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY plan_type ORDER BY day) AS still_active FROM curve
)
"""
