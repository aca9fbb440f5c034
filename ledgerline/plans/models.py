"""Risk scores and a revenue forecast learned with Spark ML.

Features are built with DataFrame aggregations over the current
subscriptions and payments; models train with Spark ML's distributed
optimisers, so neither the data nor the model fitting passes through a
single machine.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, period_end, period_start, utc_date
from ledgerline.session import stored

CHURNED = ("cancelled", "terminated")


def _payment_history(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Per subscription: decided payments, failures, money collected and
    days since the last successful payment."""
    cutoff = F.lit(as_of.isoformat()).cast("timestamp")
    status = F.col("status")
    return payments.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(
        F.count(F.when(status.isin("success", "failed"), F.lit(1))).alias("decided"),
        F.count(F.when(status == "failed", F.lit(1))).alias("failures"),
        F.count(F.when(status == "pending", F.lit(1))).alias("pending"),
        F.coalesce(F.sum(F.when(status == "success", F.col("amount"))), F.lit(0.0)).alias("collected"),
        F.datediff(utc_date(cutoff), utc_date(F.max(F.when(status == "success", F.col("date"))))).alias(
            "days_since_paid"
        ),
    )


def subscription_features(subscriptions: DataFrame, payments: DataFrame, as_of: datetime) -> DataFrame:
    """Numeric features of each current subscription with a known status."""
    cutoff = F.lit(as_of.isoformat()).cast("timestamp")
    history = _payment_history(payments, as_of)
    subs = subscriptions.where(F.col("subscription_id").isNotNull() & F.col("status").isNotNull())
    joined = subs.join(history, "subscription_id", "left")
    return joined.select(
        "subscription_id",
        "company_id",
        "status",
        F.when(F.col("status").isin(*CHURNED), 1.0).otherwise(0.0).alias("label"),
        (F.col("subscription_type") == "pro").cast("double").alias("is_pro"),
        (F.col("billing_period") == "annual").cast("double").alias("is_annual"),
        F.coalesce(F.datediff(utc_date(cutoff), "start_date"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce("decided", F.lit(0)).cast("double").alias("decided"),
        F.coalesce("failures", F.lit(0)).cast("double").alias("failures"),
        F.coalesce("pending", F.lit(0)).cast("double").alias("pending"),
        F.coalesce(F.try_divide(F.col("failures"), F.col("decided")), F.lit(0.0)).alias("failure_rate"),
        F.coalesce("collected", F.lit(0.0)).alias("collected"),
        F.coalesce("days_since_paid", F.lit(9999)).cast("double").alias("days_since_paid"),
    ).fillna(0.0, subset=["is_pro", "is_annual"])


SUBSCRIPTION_FEATURES = [
    "is_pro",
    "is_annual",
    "tenure_days",
    "decided",
    "failures",
    "pending",
    "failure_rate",
    "collected",
    "days_since_paid",
]


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="_raw_features", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def _fit(pipeline: Pipeline, training: DataFrame):
    """Fit on a persisted copy: the optimiser passes over the data many
    times, and a lost partition is recomputed from its lineage."""
    cached = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _probability(df: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability")).getItem(1)


def churn_risk_scores(subscriptions: DataFrame, payments: DataFrame, as_of: datetime, folds: int = 3) -> DataFrame:
    """Risk that each active subscription ends up cancelled or terminated.

    A logistic regression learns from current statuses (churned against
    active) and payment history. The subscriptions are dealt into ``folds``
    by their id, and each fold is scored by a model of the others: a model
    that had seen a subscription as active would rate its risk too low. Where
    there are no others to learn from, the risk is NULL.
    """
    features = stored(subscription_features(subscriptions, payments, as_of))
    fold = F.pmod(F.xxhash64("subscription_id"), F.lit(folds))
    scores = []
    for k in range(folds):
        others, active = features.where(fold != k), features.where((fold == k) & (F.col("status") == "active"))
        if others.isEmpty():
            scores.append(active.select("subscription_id", "company_id", F.lit(None).cast("double").alias("churn_risk")))
            continue
        scored = _fit(_classifier(SUBSCRIPTION_FEATURES), others).transform(active)
        scores.append(scored.select("subscription_id", "company_id", _probability(scored).alias("churn_risk")))
    return reduce(DataFrame.unionByName, scores)


def payment_features(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Numeric features of each current payment, including its
    subscription's failure rate over its other decided payments."""
    status = F.col("status")
    per_sub = payments.where(F.col("subscription_id").isNotNull()).groupBy(
        F.col("subscription_id").alias("_sid")
    ).agg(
        F.count(F.when(status.isin("success", "failed"), F.lit(1))).alias("_decided"),
        F.count(F.when(status == "failed", F.lit(1))).alias("_failed"),
    )
    plans = subscriptions.where(F.col("subscription_id").isNotNull()).select(
        F.col("subscription_id").alias("_plan_sid"),
        F.col("subscription_type").alias("_plan_type"),
        F.col("billing_period").alias("_plan_cycle"),
    )
    keyed = payments.where(F.col("subscription_payments_id").isNotNull())
    joined = keyed.join(per_sub, keyed["subscription_id"] == per_sub["_sid"], "left").join(
        plans, keyed["subscription_id"] == plans["_plan_sid"], "left"
    )
    own_decided = status.isin("success", "failed").cast("int")
    own_failed = (status == "failed").cast("int")
    others = F.coalesce(F.col("_decided"), F.lit(0)) - F.coalesce(own_decided, F.lit(0))
    others_failed = F.coalesce(F.col("_failed"), F.lit(0)) - F.coalesce(own_failed, F.lit(0))
    start, end = period_start("billing_period"), period_end("billing_period")
    return joined.select(
        "subscription_payments_id",
        "subscription_id",
        "status",
        (status == "failed").cast("double").alias("label"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce(F.try_divide(F.col("tax"), F.col("amount")), F.lit(0.0)).alias("tax_ratio"),
        F.coalesce(F.datediff(end, start), F.lit(-1)).cast("double").alias("period_days"),
        F.coalesce(others.cast("double"), F.lit(0.0)).alias("other_decided"),
        F.coalesce(F.try_divide(others_failed, others), F.lit(0.0)).alias("other_failure_rate"),
        F.coalesce((F.col("_plan_type") == "pro").cast("double"), F.lit(0.0)).alias("is_pro"),
        F.coalesce((F.col("_plan_cycle") == "annual").cast("double"), F.lit(0.0)).alias("is_annual"),
    )


PAYMENT_FEATURES = ["amount", "tax_ratio", "period_days", "other_decided", "other_failure_rate", "is_pro", "is_annual"]


def payment_failure_risk(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Probability that each pending payment fails, learned from decided
    (success or failed) payments."""
    features = payment_features(payments, subscriptions)
    decided = features.where(F.col("status").isin("success", "failed"))
    model = _fit(_classifier(PAYMENT_FEATURES), decided)
    pending = features.where(F.col("status") == "pending")
    scored = model.transform(pending)
    return scored.select(
        "subscription_payments_id", "subscription_id", _probability(scored).alias("failure_probability")
    )


def revenue_forecast(payments: DataFrame, horizon: int = 6, half_life: float = 12) -> DataFrame:
    """Monthly successful revenue with a forecast for the next ``horizon`` months.

    A quadratic trend is fitted to every month from the first to the last
    with a payment; months between them without one count as 0, and refunds
    may make a month negative. A month weighs half as much as one
    ``half_life`` months later, so that the trend follows recent growth, and
    the newest month weighs only the share of its days seen so far. Rows carry
    the actual revenue (NULL for future months) and the fitted value. Without
    a successful payment there are none.
    """
    paid = payments.where((F.col("status") == "success") & F.col("date").isNotNull())
    day = utc_date("date")
    monthly = paid.groupBy(month_start(day).alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"), F.max(day).alias("seen")
    )
    first, last, seen = monthly.agg(F.min("month"), F.max("month"), F.max("seen")).first()
    if last is None:
        return payments.sparkSession.createDataFrame([], "month date, actual_revenue double, forecast_revenue double")
    months = payments.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.add_months(F.lit(last), horizon), F.expr("interval 1 month"))).alias("month")
    )
    age = F.months_between(F.lit(last), "month")
    complete = F.lit(seen.day) / F.dayofmonth(F.last_day(F.lit(last)))
    series = months.join(monthly.drop("seen"), "month", "left").select(
        "month",
        F.when(F.col("month") <= F.lit(last), F.coalesce("revenue", F.lit(0.0))).alias("actual_revenue"),
        (-age / 12).alias("t"),
        (age * age / 144).alias("t2"),
        (F.pow(F.lit(0.5), age / half_life) * F.when(age == 0, complete).otherwise(1.0)).alias("weight"),
    )
    timeline = VectorAssembler(inputCols=["t", "t2"], outputCol="_features").transform(series)
    trend = LinearRegression(featuresCol="_features", labelCol="actual_revenue", weightCol="weight")
    model = trend.fit(timeline.where(F.col("actual_revenue").isNotNull()))
    return model.transform(timeline).select(
        "month", "actual_revenue", F.col("prediction").alias("forecast_revenue")
    ).orderBy("month")
