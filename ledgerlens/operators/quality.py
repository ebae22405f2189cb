"""Data-quality checks over staged relations, marts and raw exports.

The 24 declared assertions are unique, not-null, accepted-values and one
relationship.  Each check returns its offending rows (or per-value counts) as
a DataFrame; ``run_quality_checks`` turns them into one verdict row per
assertion with a single aggregation per relation rather than one job per
assertion.  Raw-table diagnostics (exact copies, conflicting user versions,
activity dated before signup, quarantine of rejected rows) live here too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import wall_seconds
from ledgerlens.sources.schemas import RAW_ID_COLUMNS

# Columns that must be unique, per relation.
UNIQUE_KEYS = (
    ("stg_users", "user_id"),
    ("stg_transactions", "transaction_id"),
    ("stg_app_events", "event_id"),
    ("stg_cards", "card_id"),
    ("dim_users", "user_id"),
    ("fct_transactions", "transaction_id"),
)

# Columns that must be filled, per relation.
NOT_NULL_COLUMNS = (
    ("stg_users", "user_id"),
    ("stg_transactions", "transaction_id"),
    ("stg_transactions", "user_id"),
    ("stg_transactions", "amount"),
    ("stg_app_events", "event_id"),
    ("stg_app_events", "user_id"),
    ("stg_cards", "card_id"),
    ("stg_cards", "user_id"),
    ("dim_users", "user_id"),
    ("fct_transactions", "transaction_id"),
)

# Accepted category values, per relation and column.
ACCEPTED_VALUES = (
    ("stg_users", "kyc_status", ("verified", "pending", "failed")),
    ("stg_users", "plan_type", ("free", "smart", "metal")),
    ("stg_transactions", "status", ("completed", "failed", "pending")),
    ("stg_transactions", "transaction_type", ("payment", "transfer", "atm")),
    (
        "stg_app_events",
        "event_type",
        (
            "app_open",
            "card_activated",
            "first_transfer",
            "notification_clicked",
            "settings_changed",
            "support_opened",
        ),
    ),
    ("stg_cards", "card_status", ("active", "blocked", "cancelled")),
    ("dim_users", "engagement_segment", ("dormant", "low", "medium", "high")),
)

# Foreign keys: (child relation, column, parent relation, parent column).
RELATIONSHIPS = (("stg_transactions", "user_id", "stg_users", "user_id"),)


class QualityCheckFailed(RuntimeError):
    """Raised when a run of the declared assertions has failures."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (an anti-join)."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def unique_violations(relations: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """One row per (model, column_name, value) of duplicated non-NULL keys."""
    parts = [
        check_unique(relations[model], column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", F.col("n_rows").cast("long")
        )
        for model, column in keys
    ]
    return _union(parts)


def null_counts(relations: dict[str, DataFrame], columns=NOT_NULL_COLUMNS) -> DataFrame:
    """NULL rows of each declared not-null column, zero counts included.

    Columns of the same relation are counted in one aggregation.
    """
    by_model: dict[str, list[str]] = {}
    for model, column in columns:
        by_model.setdefault(model, []).append(column)
    parts = []
    for model, cols in by_model.items():
        counts = relations[model].agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols]
        )
        stacked = F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        )
        parts.append(counts.select(F.lit(model).alias("model"), stacked))
    return _union(parts)


def accepted_value_violations(relations: dict[str, DataFrame], rules=ACCEPTED_VALUES) -> DataFrame:
    """One row per (model, column_name, value) outside its accepted set, with the row count."""
    parts = [
        check_accepted_values(relations[model], column, values).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", F.col("n_rows").cast("long")
        )
        for model, column, values in rules
    ]
    return _union(parts)


def relationship_violations(relations: dict[str, DataFrame], rules=RELATIONSHIPS) -> DataFrame:
    parts = [
        check_relationship(relations[child], column, relations[parent], parent_column).select(
            F.lit(child).alias("model"), F.lit(column).alias("column_name"), F.col(column).alias("value")
        )
        for child, column, parent, parent_column in rules
    ]
    return _union(parts)


def run_quality_checks(relations: dict[str, DataFrame]) -> DataFrame:
    """One verdict row per declared assertion: failures and whether it passed.

    failures counts NULL rows for not_null, duplicated values for unique,
    distinct offending values for accepted_values and orphan rows for
    relationships.  All assertions are evaluated even when some fail, each
    as a global aggregate (one row even when nothing offends).  Assertions
    on the same relation share passes: a key's unique and not-null checks,
    and the relation's other not-null columns, come from one count per key
    value (the NULL group holds the NULL keys), and its accepted-value
    columns from one count per combination of their values.
    """

    def labelled(model: str, column: str, check: str, failures) -> F.Column:
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            failures.cast("long").alias("failures"),
        )

    parts = []
    for model, column in UNIQUE_KEYS:
        # The relation's other not-null columns are counted in the same pass, per key value.
        others = [c for m, c in NOT_NULL_COLUMNS if m == model and c != column]
        per_value = relations[model].groupBy(column).agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in others]
        )
        verdicts = [labelled(model, column, "unique", F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)))]
        if (model, column) in NOT_NULL_COLUMNS:
            nulls = F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0))
            verdicts.append(labelled(model, column, "not_null", nulls))
        verdicts += [labelled(model, c, "not_null", F.coalesce(F.sum(f"_null_{c}"), F.lit(0))) for c in others]
        parts.append(per_value.agg(F.array(*verdicts).alias("v")).select(F.inline("v")))
    keyed = {m for m, _ in UNIQUE_KEYS}
    unkeyed_nulls = [(m, c) for m, c in NOT_NULL_COLUMNS if m not in keyed]
    if unkeyed_nulls:
        parts.append(
            null_counts(relations, unkeyed_nulls).select(
                "model", "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").cast("long").alias("failures")
            )
        )
    by_model: dict[str, list] = {}
    for model, column, values in ACCEPTED_VALUES:
        by_model.setdefault(model, []).append((column, values))
    for model, rules in by_model.items():
        columns = [c for c, _ in rules]
        combos = relations[model].groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        verdicts = [
            labelled(
                model,
                column,
                "accepted_values",
                F.count_distinct(F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(values)), F.col(column))),
            )
            for column, values in rules
        ]
        parts.append(combos.agg(F.array(*verdicts).alias("v")).select(F.inline("v")))
    for child, column, parent, key in RELATIONSHIPS:
        orphans = check_relationship(relations[child], column, relations[parent], key)
        parts.append(orphans.agg(F.array(labelled(child, column, "relationships", F.count(F.lit(1)))).alias("v")).select(F.inline("v")))
    return _union(parts).select(
        "model",
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def assert_checks_pass(verdicts: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` naming every failed assertion."""
    failed = verdicts.filter(~F.col("passed")).select("model", "column_name", "check_name", "failures").collect()
    if failed:
        names = ", ".join(f"{r.check_name}({r.model}.{r.column_name})={r.failures}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data-quality assertions failed: {names}")


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Raw-table diagnostics ------------------------------------------------------


def duplicate_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, extra copies and ids held by several different rows.

    Rows are reduced to distinct rows with their copy count (NULL equals NULL
    in grouping), then to one row per id with its number of versions; the
    table totals are a single aggregate over that, so no join is needed.
    """
    parts = []
    for name, df in raw_tables.items():
        id_column = RAW_ID_COLUMNS[name]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_id = distinct_rows.groupBy(id_column).agg(
            F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
        )
        totals = per_id.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
            F.count_if(F.col(id_column).isNotNull() & (F.col("versions") > 1)).alias("repeated_keys"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.col("total_rows").cast("long").alias("total_rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
                (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("extra_copies"),
                F.col("repeated_keys").cast("long").alias("repeated_keys"),
            )
        )
    return _union(parts)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: rows, NULLs, distinct values and, by type, the commonest, longest or outermost.

    A table's columns are laid out below each other as texts and counted by
    value, so all of them take one pass and one shuffle, combined before it.
    Numbers and times survive the way to text and back unchanged.
    """
    kinds = [(name, f.name, f.dataType.typeName()) for name, df in tables.items() for f in df.schema]

    def cells(name: str, df: DataFrame) -> DataFrame:
        # Adding 0.0 makes one value of 0.0 and -0.0, which are equal.
        values = {f.name: F.col(f.name) + 0.0 if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema}
        pairs = [F.struct(F.lit(c).alias("column_name"), value.cast("string").alias("value")) for c, value in values.items()]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs)))

    column = ("table_name", "column_name")
    counted = reduce(DataFrame.unionAll, [cells(name, df) for name, df in tables.items()]).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    number, time = F.col("value").try_cast("double"), F.col("value").try_cast("timestamp_ntz")
    found = counted.groupBy(*column).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("null_values"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("minus_n"), "value"))).alias("top"),
        F.max(F.length("value")).cast("long").alias("longest"),
        *[f(c).alias(f"{f.__name__}_{name}") for name, c in (("number", number), ("time", time)) for f in (F.min, F.max)],
    )
    names = counted.sparkSession.createDataFrame(kinds, "table_name string, column_name string, kind string")

    def only(kind: str, value: str, name: str):
        return F.when(F.col("kind") == kind, F.col(value)).alias(name)

    return (
        names.join(found, list(column), "left")
        .withColumn("top_n", -F.col("top.minus_n"))
        .select(
            *column,
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "null_values", "distinct_values")],
            only("string", "top.value", "most_common"),
            only("string", "top_n", "most_common_rows"),
            only("string", "longest", "max_length"),
            only("double", "min_number", "lowest"),
            only("double", "max_number", "highest"),
            only("timestamp_ntz", "min_time", "earliest"),
            only("timestamp_ntz", "max_time", "latest"),
        )
    )


def conflicting_user_rows(raw_users: DataFrame) -> DataFrame:
    """User ids whose raw rows disagree, with their distinct statuses and plans."""
    versions = (
        raw_users.filter(F.col("user_id").isNotNull())
        .groupBy(*raw_users.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_user = versions.groupBy("user_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.array_sort(F.collect_set("kyc_status")).alias("kyc_statuses"),
        F.array_sort(F.collect_set("plan_type")).alias("plan_types"),
    )
    return per_user.filter(F.col("n_versions") > 1)


def activity_before_signup(
    staged_users: DataFrame, staged_events: DataFrame, staged_transactions: DataFrame, staged_cards: DataFrame
) -> DataFrame:
    """Events, transactions and cards dated before their user's signup time."""
    signups = staged_users.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", F.col("created_at").alias("signup_at")
    )
    records = (
        staged_events.select(F.lit("app_events").alias("source"), F.col("event_id").alias("record_id"), "user_id", "created_at")
        .unionByName(
            staged_transactions.select(
                F.lit("bank_transactions").alias("source"), F.col("transaction_id").alias("record_id"), "user_id", "created_at"
            )
        )
        .unionByName(
            staged_cards.select(F.lit("cards").alias("source"), F.col("card_id").alias("record_id"), "user_id", "created_at")
        )
        .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    )
    early = records.join(signups, "user_id").filter(F.col("created_at") < F.col("signup_at"))
    seconds = wall_seconds(F.col("signup_at")) - wall_seconds(F.col("created_at"))
    return early.select(
        "source",
        "record_id",
        "user_id",
        "created_at",
        "signup_at",
        F.floor(seconds / 60).cast("long").alias("minutes_before"),
    )


def quarantine_reasons(raw_tables: dict[str, DataFrame]) -> dict[str, object]:
    """Per raw table, the rejection reason expression (NULL for accepted rows)."""
    reasons = {}
    for name in raw_tables:
        id_column = RAW_ID_COLUMNS[name]
        reason = F.when(F.col(id_column).isNull(), F.lit("null_id"))
        if name == "bank_transactions":
            reason = reason.when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("bad_amount"))
        reasons[name] = reason
    return reasons


def rejected_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows staging rejects, with the reason; repeats kept."""
    reasons = quarantine_reasons(raw_tables)
    parts = []
    for name, df in raw_tables.items():
        id_column = RAW_ID_COLUMNS[name]
        parts.append(
            df.withColumn("reason", reasons[name])
            .filter(F.col("reason").isNotNull())
            .select(
                F.lit(name).alias("table_name"),
                F.col(id_column).alias("record_id"),
                "user_id",
                F.col("created_at").cast("timestamp_ntz").alias("created_at"),
                "reason",
            )
        )
    return _union(parts)


def accepted_raw_rows(raw_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows staging accepts, per table (the complement of ``rejected_raw_rows``)."""
    reasons = quarantine_reasons(raw_tables)
    return {name: df.filter(reasons[name].isNull()) for name, df in raw_tables.items()}


# Reference SQL (DuckDB) over the staged relations and marts.
UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_KEYS
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {m}"
    for m, c in NOT_NULL_COLUMNS
)

ACCEPTED_VALUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows FROM {m} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vs)}) GROUP BY {c}"
    for m, c, vs in ACCEPTED_VALUES
)

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.transaction_id, t.user_id FROM stg_transactions t
WHERE t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = t.user_id)
"""

DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
           (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
           (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
                                  GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys"""
    for t, k in RAW_ID_COLUMNS.items()
)

CONFLICTING_USER_ROWS_SQL = """
SELECT user_id, sum(copies) AS n_rows, count(*) AS n_versions,
       list_sort(list_distinct(list(kyc_status) FILTER (WHERE kyc_status IS NOT NULL))) AS kyc_statuses,
       list_sort(list_distinct(list(plan_type) FILTER (WHERE plan_type IS NOT NULL))) AS plan_types
FROM (SELECT *, count(*) AS copies FROM users WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id HAVING count(*) > 1
"""

ACTIVITY_BEFORE_SIGNUP_SQL = """
SELECT r.source, r.record_id, r.user_id, r.created_at, u.created_at AS signup_at,
       CAST(floor(epoch_us(u.created_at - r.created_at) / 60000000.0) AS BIGINT) AS minutes_before
FROM (
    SELECT 'app_events' AS source, event_id AS record_id, user_id, created_at FROM stg_app_events
    UNION ALL SELECT 'bank_transactions', transaction_id, user_id, created_at FROM stg_transactions
    UNION ALL SELECT 'cards', card_id, user_id, created_at FROM stg_cards
) r JOIN stg_users u ON r.user_id = u.user_id
WHERE r.created_at IS NOT NULL AND u.created_at IS NOT NULL AND r.created_at < u.created_at
"""

REJECTED_RAW_ROWS_SQL = """
SELECT 'users' AS table_name, user_id AS record_id, user_id, created_at, 'null_id' AS reason FROM users WHERE user_id IS NULL
UNION ALL SELECT 'bank_transactions', transaction_id, user_id, created_at,
       CASE WHEN transaction_id IS NULL THEN 'null_id' ELSE 'bad_amount' END
FROM bank_transactions WHERE transaction_id IS NULL OR amount IS NULL OR amount <= 0
UNION ALL SELECT 'app_events', event_id, user_id, created_at, 'null_id' FROM app_events WHERE event_id IS NULL
UNION ALL SELECT 'cards', card_id, user_id, created_at, 'null_id' FROM cards WHERE card_id IS NULL
"""
