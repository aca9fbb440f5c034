"""Subscription status reports by start cohort and by end week.

The weekly churn report counts current subscription statuses per calendar
year and Sunday-started week of the start date: "new" means currently
active. It is a cohort view of current status, not a cancellation rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar_year, month_start, sunday_week
from ledgerline.operators import count_by_value

CHURN_COUNTS = {
    "total_new_subscriptions": "active",
    "total_cancelled_subscriptions": "cancelled",
    "total_terminated_subscriptions": "terminated",
}


def weekly_churn(subscriptions: DataFrame) -> DataFrame:
    """Per (year, week) of ``start_date``: active, cancelled and terminated
    counts, newest week first. Expects production subscriptions (validated
    status, ``start_date`` a date); NULL start dates are skipped."""
    dated = subscriptions.where(F.col("start_date").isNotNull())
    report = count_by_value(
        dated,
        [calendar_year("start_date").alias("year"), sunday_week("start_date").alias("week")],
        "status",
        CHURN_COUNTS,
    )
    return report.orderBy(F.col("year").desc(), F.col("week").desc())


def churn_by_end_week(subscriptions: DataFrame) -> DataFrame:
    """Cancelled and terminated subscriptions by the Sunday week they ended."""
    ended = subscriptions.where(
        F.col("status").isin("cancelled", "terminated") & F.col("end_date").isNotNull()
    )
    report = count_by_value(
        ended,
        [calendar_year("end_date").alias("year"), sunday_week("end_date").alias("week")],
        "status",
        {"cancelled": "cancelled", "terminated": "terminated"},
    )
    return report.orderBy(F.col("year").desc(), F.col("week").desc())


def weekly_churn_rate(subscriptions: DataFrame) -> DataFrame:
    """Share of each weekly start cohort now cancelled or terminated."""
    dated = subscriptions.where(F.col("start_date").isNotNull())
    counts = count_by_value(
        dated,
        [calendar_year("start_date").alias("year"), sunday_week("start_date").alias("week")],
        "status",
        {"active": "active", "cancelled": "cancelled", "terminated": "terminated"},
    )
    churned = F.col("cancelled") + F.col("terminated")
    decided = F.col("active") + churned
    return counts.select(
        "year",
        "week",
        "active",
        churned.alias("churned"),
        F.when(decided > 0, churned / decided).alias("churn_rate"),
    ).orderBy(F.col("year").desc(), F.col("week").desc())


def cohort_retention_monthly(subscriptions: DataFrame) -> DataFrame:
    """Per monthly start cohort: started, and how many are now in each status."""
    dated = subscriptions.where(F.col("start_date").isNotNull())
    counts = dated.groupBy(month_start("start_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("started"),
        *[
            F.count(F.when(F.col("status") == s, F.lit(1))).alias(s)
            for s in ("active", "cancelled", "terminated")
        ],
    )
    return counts.select(
        "cohort_month",
        "started",
        "active",
        "cancelled",
        "terminated",
        (F.col("active") / F.col("started")).alias("active_share"),
    ).orderBy("cohort_month")
