"""Behavioural models: churn propensity, transaction anomaly scores, user
clusters and a 90-day volume forecast.

Features are built with DataFrame aggregations (one row per user), models
are ``pyspark.ml`` estimators, which train with distributed passes over the
feature rows, and holdout splits are a hash of the user id, so they never
look at labels and do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import as_date
from ledgerlens.operators.activity import active_days
from ledgerlens.operators.cohorts import verified_users
from ledgerlens.operators.staging import completed


def holdout_flag(user_id: str = "user_id", percent: int = 20) -> F.Column:
    """A stable, label-blind holdout of about ``percent`` % of users (hash of the id)."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(100)) < F.lit(percent)


def activity_features(activity: DataFrame, cutoff: dt.date | str, prefix: str = "") -> DataFrame:
    """Per user, activity measures from days strictly before ``cutoff``."""
    c = as_date(cutoff)
    rows = activity.filter(F.col("user_id").isNotNull() & (F.col("activity_date") < c))
    return rows.groupBy("user_id").agg(
        F.datediff(c, F.max("activity_date")).cast("double").alias(f"{prefix}days_since_active"),
        F.count(F.lit(1)).cast("double").alias(f"{prefix}active_days"),
        F.count_if(F.col("activity_date") >= F.date_sub(c, 30)).cast("double").alias(f"{prefix}active_days_30"),
        F.count_if(F.col("activity_date") >= F.date_sub(c, 90)).cast("double").alias(f"{prefix}active_days_90"),
        F.sum("n_events").cast("double").alias(f"{prefix}n_events"),
        F.sum("n_transactions").cast("double").alias(f"{prefix}n_transactions"),
        F.log1p(F.sum("total_amount").cast("double")).alias(f"{prefix}log_volume"),
        F.log1p(F.sum(F.when(F.col("activity_date") >= F.date_sub(c, 90), F.col("total_amount"))).cast("double")).alias(
            f"{prefix}log_volume_90"
        ),
    )


# Churn propensity ------------------------------------------------------------

CHURN_FEATURES = (
    "days_since_active",
    "active_days",
    "active_days_30",
    "active_days_90",
    "n_events",
    "n_transactions",
    "log_volume",
    "log_volume_90",
    "tenure_days",
    "is_paying_plan",
    "total_cards",
)


def churn_training_set(
    staged_users: DataFrame,
    staged_cards: DataFrame,
    activity: DataFrame,
    cutoff: dt.date | str = "2024-09-01",
    horizon_end: dt.date | str = "2024-10-30",
    min_tenure_days: int = 30,
) -> DataFrame:
    """One row per eligible verified user: features before ``cutoff``, label and holdout flag.

    Eligible: verified, signed up at least ``min_tenure_days`` before the
    cutoff, and active at least once before it.  label = 1 when the user has
    no activity from the cutoff through ``horizon_end``.  Features use only
    activity and cards dated before the cutoff, plus the user's attributes.
    """
    c = as_date(cutoff)
    users = (
        verified_users(staged_users)
        .filter(F.col("signup_date") < F.date_sub(c, min_tenure_days))
        .groupBy("user_id")
        .agg(
            F.datediff(c, F.min("signup_date")).cast("double").alias("tenure_days"),
            F.max(F.when(F.col("plan_type").isin("smart", "metal"), 1.0).otherwise(0.0)).alias("is_paying_plan"),
        )
    )
    cards = (
        staged_cards.filter(F.col("user_id").isNotNull() & (F.col("issued_date") < c))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("double").alias("total_cards"))
    )
    later = (
        active_days(activity)
        .filter(F.col("activity_date").between(c, as_date(horizon_end)))
        .select("user_id")
        .distinct()
        .withColumn("active_later", F.lit(1))
    )
    features = activity_features(activity, cutoff)
    return (
        users.join(features, "user_id")
        .join(cards, "user_id", "left")
        .join(later, "user_id", "left")
        .select(
            "user_id",
            *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in CHURN_FEATURES],
            F.when(F.col("active_later").isNull(), 1).otherwise(0).cast("int").alias("label"),
            holdout_flag().alias("is_holdout"),
        )
    )


def fit_churn_model(training: DataFrame) -> PipelineModel:
    """Standardised logistic regression on the non-holdout users."""
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    return estimator.fit(training.filter(~F.col("is_holdout")))


def score_churn(model: PipelineModel, training: DataFrame) -> DataFrame:
    scored = model.transform(training)
    return scored.select(
        "user_id", "label", "is_holdout", vector_to_array("probability")[1].alias("churn_score")
    )


def holdout_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of churn_score against label over holdout users."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scores.filter(F.col("is_holdout")).withColumn("label", F.col("label").cast("double")))


# Transaction anomaly scores ------------------------------------------------------

ROBUST_Z_THRESHOLD = 3.5
# A normal distribution's interquartile range is 1.349 standard deviations.
IQR_TO_SIGMA = 1.349


def amount_baselines(log_amounts: DataFrame, staged_users: DataFrame, prior_weight: int, accuracy: int) -> DataFrame:
    """What is usual for each user: ``median`` and ``sigma`` of log amounts, and ``own_share``.

    A user's own quartiles count the more the longer their history; the rest
    comes from the users of their plan, each of whom counts once however busy.
    A plan's spread is that of its users' medians and of the typical user's
    own amounts together.  Users without a plan or unknown to the bank form a
    group of their own.
    """
    quartiles = F.percentile_approx("log_amount", [0.25, 0.5, 0.75], accuracy)
    own = log_amounts.groupBy("user_id").agg(quartiles.alias("q"), F.count(F.lit(1)).alias("n"))
    own = own.select("user_id", "n", F.col("q")[1].alias("own_median"), ((F.col("q")[2] - F.col("q")[0]) / IQR_TO_SIGMA).alias("own_sigma"))
    plans = staged_users.groupBy("user_id").agg(F.min("plan_type").alias("plan_type"))
    users = own.join(plans, "user_id", "left").withColumn("plan_type", F.coalesce("plan_type", F.lit("")))
    medians = F.percentile_approx("own_median", [0.25, 0.5, 0.75], accuracy)
    typical = users.groupBy("plan_type").agg(medians.alias("q"), F.percentile_approx("own_sigma", 0.5, accuracy).alias("within"))
    between = (F.col("q")[2] - F.col("q")[0]) / IQR_TO_SIGMA
    typical = typical.select("plan_type", F.col("q")[1].alias("plan_median"), F.hypot("within", between).alias("plan_sigma"))
    share = F.col("n") / (F.col("n") + F.lit(prior_weight))
    return users.join(typical, "plan_type").select(
        "user_id",
        share.alias("own_share"),
        (share * F.col("own_median") + (1 - share) * F.col("plan_median")).alias("median"),
        F.sqrt(share * F.pow("own_sigma", F.lit(2)) + (1 - share) * F.pow("plan_sigma", F.lit(2))).alias("sigma"),
    )


def transaction_anomaly_scores(
    staged_transactions: DataFrame, staged_users: DataFrame, prior_weight: int = 5, accuracy: int = 1000
) -> DataFrame:
    """Score each completed transaction by how far its amount is from what is usual for its user.

    The score is a robust z-score of log amounts against the user's baseline
    (``amount_baselines``), where the plan counts as much as ``prior_weight``
    transactions of the user's own.  ``baseline`` names which of the two counts
    more.  Transactions without a user are scored as one user's.

    Transactions meet their baseline in one join, whose busy users adaptive
    execution splits over several tasks.
    """
    tx = completed(staged_transactions).withColumn("log_amount", F.log1p(F.col("amount").cast("double")))
    usual = amount_baselines(tx.select("user_id", "log_amount"), staged_users, prior_weight, accuracy).withColumnRenamed("user_id", "_user")
    joined = tx.join(usual, F.col("user_id").eqNullSafe(F.col("_user")), "left")
    score = F.abs(F.col("log_amount") - F.col("median")) / F.greatest("sigma", F.lit(0.05))
    return joined.select(
        "transaction_id",
        "user_id",
        "created_at",
        "amount",
        "transaction_type",
        F.expm1("median").alias("typical_amount"),
        F.when(F.col("own_share") >= 0.5, F.lit("user")).otherwise(F.lit("plan")).alias("baseline"),
        score.alias("anomaly_score"),
        (score > ROBUST_Z_THRESHOLD).alias("is_anomaly"),
    )


# Behaviour clusters ----------------------------------------------------------

CLUSTER_FEATURES = ("log_ltv", "log_transactions", "active_months", "log_active_days", "log_events", "total_cards")


def user_behaviour_features(customers: DataFrame, activity: DataFrame) -> DataFrame:
    per_user = customers.groupBy("user_id").agg(
        F.log1p(F.max("lifetime_value").cast("double")).alias("log_ltv"),
        F.log1p(F.max("total_transactions").cast("double")).alias("log_transactions"),
        F.max("active_months").cast("double").alias("active_months"),
        F.max("total_cards").cast("double").alias("total_cards"),
    )
    known = activity.filter(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
    act = known.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_active_days"),
        F.log1p(F.sum("n_events").cast("double")).alias("log_events"),
    )
    joined = per_user.join(act, "user_id", "left")
    return joined.select("user_id", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in CLUSTER_FEATURES])


def fit_user_clusters(features: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 1000) -> PipelineModel:
    """Standardise the features, then run k-means until the centres settle.

    Raises ``RuntimeError`` if they still move after ``max_iter`` iterations.
    """
    estimator = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
        ]
    )
    model = estimator.fit(features)
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"the cluster centres still move after {max_iter} iterations")
    return model


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(features)
    spark = features.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    with_centre = assigned.join(F.broadcast(centre_rows), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select("user_id", F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"), *CLUSTER_FEATURES)


# Volume forecast -------------------------------------------------------------

FORECAST_FEATURES = (
    "days_since_active",
    "active_days",
    "active_days_30",
    "active_days_90",
    "n_transactions",
    "log_volume",
    "log_volume_90",
)


def volume_in_window(staged_transactions: DataFrame, start: dt.date | str, days: int) -> DataFrame:
    s = as_date(start)
    rows = completed(staged_transactions).filter(
        F.col("user_id").isNotNull() & (F.col("transaction_date") >= s) & (F.col("transaction_date") < F.date_add(s, days))
    )
    return rows.groupBy("user_id").agg(F.sum("amount").alias("volume"))


def ltv_forecast(
    staged_users: DataFrame,
    staged_transactions: DataFrame,
    activity: DataFrame,
    score_date: dt.date | str,
    horizon_days: int = 90,
    data_end: dt.date | str | None = None,
) -> DataFrame:
    """Forecast each user's completed volume over the ``horizon_days`` after ``score_date``.

    A linear model on log scale is trained on the same features one horizon
    earlier (history before ``score_date - horizon`` predicting the volume of
    the following horizon), then applied to the history before
    ``score_date``.  Every user gets a forecast, with or without history.  The
    actual volume is shown next to it, unless ``data_end`` says that the data
    stops before the horizon does.
    """
    score_day = dt.date.fromisoformat(str(score_date))
    train_day = score_day - dt.timedelta(days=horizon_days)
    known = data_end is None or dt.date.fromisoformat(str(data_end)) >= score_day + dt.timedelta(days=horizon_days)
    users = staged_users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()

    def frame(day: dt.date) -> DataFrame:
        feats = activity_features(activity, day)
        target = volume_in_window(staged_transactions, day, horizon_days)
        joined = users.join(feats, "user_id", "left").join(target, "user_id", "left")
        return joined.select(
            "user_id",
            *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in FORECAST_FEATURES],
            F.log1p(F.coalesce(F.col("volume").cast("double"), F.lit(0.0))).alias("label"),
            F.coalesce(F.col("volume"), F.lit(0).cast("decimal(28,2)")).alias("actual_volume"),
        )

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(frame(train_day))
    scored = model.transform(frame(score_day))
    return scored.select(
        "user_id",
        F.lit(score_day).alias("forecast_from"),
        F.lit(horizon_days).alias("horizon_days"),
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("forecast_volume"),
        F.when(F.lit(known), F.col("actual_volume").cast("decimal(28,2)")).alias("actual_volume"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast against the actual volume, and of a zero forecast."""
    return forecasts.agg(
        F.avg(F.abs(F.col("forecast_volume") - F.col("actual_volume").cast("double"))).alias("mae"),
        F.avg(F.col("actual_volume").cast("double")).alias("mae_of_zero_forecast"),
    )

