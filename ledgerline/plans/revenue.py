"""Subscription revenue, payment outcomes and renewal reports.

Inputs are the current (production) subscriptions and payments: latest
version per key with categories validated, so an off-list status is NULL.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import days_between, month_start, period_end, period_start, utc_date
from ledgerline.operators.sequence import POSITION, sequence_within_groups
from ledgerline.session import stored


def _successful(payments: DataFrame) -> DataFrame:
    return payments.where((F.col("status") == "success") & F.col("date").isNotNull())


def _month(column: str = "date"):
    return month_start(utc_date(column)).alias("month")


def monthly_subscription_revenue(payments: DataFrame) -> DataFrame:
    """Per UTC month of successful payments: count, revenue and tax."""
    return _successful(payments).groupBy(_month()).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"), F.sum("tax").alias("tax")
    )


def revenue_by_plan_month(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Successful revenue per month, plan and billing cycle of the
    subscription paid for; payments for unknown subscriptions are dropped."""
    plans = subscriptions.where(F.col("subscription_id").isNotNull()).select(
        F.col("subscription_id").alias("_sid"), "subscription_type", "billing_period"
    )
    paid = _successful(payments).select("subscription_id", "date", "amount")
    joined = paid.join(plans, paid["subscription_id"] == plans["_sid"], "inner")
    return joined.groupBy(_month(), "subscription_type", "billing_period").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")
    )


def payment_status_monthly(payments: DataFrame) -> DataFrame:
    """Per UTC month: payments by validated status and the success rate."""
    status = F.col("status")
    counts = payments.where(F.col("date").isNotNull()).groupBy(_month()).agg(
        *[F.count(F.when(status == s, F.lit(1))).alias(s) for s in ("pending", "success", "failed")],
        F.count(F.when(~status.isin("pending", "success", "failed") | status.isNull(), F.lit(1))).alias(
            "invalid"
        ),
    )
    decided = F.col("success") + F.col("failed")
    return counts.withColumn("success_rate", F.when(decided > 0, F.col("success") / decided))


def subscription_lifetime_value(payments: DataFrame) -> DataFrame:
    """Per subscription: successful payments, money collected, first and last."""
    paid = payments.where((F.col("status") == "success") & F.col("subscription_id").isNotNull())
    return paid.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("collected"),
        F.min("date").alias("first_payment"),
        F.max("date").alias("last_payment"),
    )


def company_lifetime_value(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per company: subscriptions paid for, successful payments, collected."""
    owners = subscriptions.where(
        F.col("subscription_id").isNotNull() & F.col("company_id").isNotNull()
    ).select(F.col("subscription_id").alias("_sid"), "company_id")
    paid = payments.where(F.col("status") == "success").select("subscription_id", "amount")
    joined = paid.join(owners, paid["subscription_id"] == owners["_sid"], "inner")
    return joined.groupBy("company_id").agg(
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("collected"),
    )


def active_subscriptions_by_country(subscriptions: DataFrame, companies: DataFrame) -> DataFrame:
    """Active subscriptions per country of the company and plan."""
    active = subscriptions.where(F.col("status") == "active").select("company_id", "subscription_type")
    countries = companies.where(F.col("company_id").isNotNull()).select(
        F.col("company_id").alias("_cid"), "country"
    )
    joined = active.join(countries, active["company_id"] == countries["_cid"], "left")
    return joined.groupBy("country", "subscription_type").agg(F.count(F.lit(1)).alias("subscriptions"))


def company_subscription_summary(subscriptions: DataFrame) -> DataFrame:
    """Per company: current subscriptions by validated status and plan."""
    status, plan = F.col("status"), F.col("subscription_type")
    return subscriptions.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        *[F.count(F.when(status == s, F.lit(1))).alias(s) for s in ("active", "cancelled", "terminated")],
        F.count(F.when(status.isNull(), F.lit(1))).alias("invalid_status"),
        *[F.count(F.when(plan == p, F.lit(1))).alias(p) for p in ("pro", "started")],
    )


def overdue_renewals(subscriptions: DataFrame, payments: DataFrame, as_of: datetime) -> DataFrame:
    """Active subscriptions past their next billing date before ``as_of``
    with no successful payment on or after that date."""
    cutoff = F.lit(as_of.isoformat()).cast("timestamp")
    due = subscriptions.where(
        (F.col("status") == "active")
        & F.col("next_billing_date").isNotNull()
        & (F.col("next_billing_date") < cutoff)
    ).select("subscription_id", "company_id", "next_billing_date")
    paid = (
        payments.where(F.col("status") == "success")
        .groupBy(F.col("subscription_id").alias("_sid"))
        .agg(F.max("date").alias("_paid"))
    )
    settled = (due["subscription_id"] == paid["_sid"]) & (paid["_paid"] >= due["next_billing_date"])
    open_ = due.join(paid, settled, "left_anti")
    return open_.withColumn(
        "days_overdue", days_between(utc_date(cutoff), utc_date("next_billing_date"))
    )


def payment_amount_outliers(payments: DataFrame) -> DataFrame:
    """Payments far from their subscription's median amount.

    An outlier has the opposite sign to a non-zero median, or an absolute
    value above three times or below a third of the median's. Equal amounts
    of a subscription are counted before anything is sorted, and the median is
    read where the running count passes the middle, so no task holds all the
    amounts of a very busy subscription.
    """
    kept = payments.where(
        F.col("subscription_payments_id").isNotNull()
        & F.col("subscription_id").isNotNull()
        & F.col("amount").isNotNull()
    ).select("subscription_payments_id", "subscription_id", "amount")
    amounts = kept.groupBy("subscription_id", "amount").agg(F.count("*").alias("_n"))
    running = sequence_within_groups(amounts, ["subscription_id"], [F.col("amount")], weight="_n")
    totals = running.groupBy(F.col("subscription_id").alias("_total_sid")).agg(F.max(POSITION).alias("_total"))

    def holds(place: str) -> Column:
        return F.expr(place).between(F.col(POSITION) - F.col("_n") + 1, F.col(POSITION)).cast("int")

    medians = (
        running.join(totals, F.col("subscription_id") == F.col("_total_sid"))
        .withColumn("_middle", holds("(_total + 1) div 2") + holds("_total div 2 + 1"))
        .where("_middle > 0")
        .groupBy(F.col("subscription_id").alias("_sid"))
        .agg(F.sum(F.col("amount") * F.col("_middle") / 2).alias("median_amount"))
    )
    joined = kept.join(medians, kept["subscription_id"] == medians["_sid"], "inner")
    amount, median = F.col("amount"), F.col("median_amount")
    outlier = (
        ((median != 0) & (F.signum(amount) * F.signum(median) < 0))
        | (F.abs(amount) > F.lit(3) * F.abs(median))
        | (F.abs(amount) < F.abs(median) / F.lit(3))
    )
    return joined.where(outlier).select("subscription_payments_id", "subscription_id", "amount", "median_amount")


def billing_period_gaps(payments: DataFrame) -> DataFrame:
    """Gaps (positive) and overlaps (negative) between consecutive billed
    periods of each subscription, in days; contiguous periods give no row."""
    periods = payments.select(
        "subscription_payments_id",
        "subscription_id",
        period_start("billing_period").alias("_start"),
        period_end("billing_period").alias("_end"),
    ).where(
        F.col("subscription_payments_id").isNotNull()
        & F.col("subscription_id").isNotNull()
        & F.col("_start").isNotNull()
        & F.col("_end").isNotNull()
    )
    order = [F.col(c).asc() for c in ("_start", "_end", "subscription_payments_id")]
    ordered = sequence_within_groups(
        periods, ["subscription_id"], order, carry=["_end", "subscription_payments_id"]
    )
    paired = ordered.select(
        "subscription_id",
        F.col("_prev_subscription_payments_id").alias("previous_payment_id"),
        F.col("subscription_payments_id").alias("next_payment_id"),
        (F.datediff("_start", "_prev__end") - F.lit(1)).cast("bigint").alias("gap_days"),
    )
    return paired.where(F.col("previous_payment_id").isNotNull() & (F.col("gap_days") != 0))


def failed_payment_streaks(payments: DataFrame) -> DataFrame:
    """Per subscription with a failure: failed and decided payments and the
    longest run of consecutive failures, ordered by date then id."""
    decided = payments.where(
        F.col("subscription_payments_id").isNotNull()
        & F.col("subscription_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("status").isin("success", "failed")
    ).select("subscription_id", "subscription_payments_id", "date", "status")
    order = [F.col("date").asc(), F.col("subscription_payments_id").asc()]
    overall = sequence_within_groups(decided, ["subscription_id"], order).withColumnRenamed(POSITION, "_overall")
    islands = sequence_within_groups(overall, ["subscription_id", "status"], order).withColumn(
        "_island", F.col("_overall") - F.col(POSITION)
    )
    runs = islands.groupBy("subscription_id", "status", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return (
        runs.groupBy("subscription_id")
        .agg(
            F.sum(F.when(F.col("status") == "failed", F.col("_len"))).alias("failed"),
            F.sum("_len").alias("total"),
            F.max(F.when(F.col("status") == "failed", F.col("_len"))).alias("longest_failed_streak"),
        )
        .where(F.col("failed") > 0)
        .select(
            "subscription_id",
            F.col("failed").cast("bigint"),
            F.col("total").cast("bigint"),
            F.col("longest_failed_streak").cast("bigint"),
        )
    )


def dunning_recovery(payments: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC month of failed payments: how many a later success of the same
    subscription followed within ``days`` times 24 hours.

    Time is cut into spans of ``days``. A success within reach of a failure is
    then either a later one of the same span or one early enough in the next,
    so the first and the last success of each span decide, and payments are
    never paired up or sorted. Without a subscription a failure is never
    recovered. Payments without an id don't count.
    """
    reach = days * 86_400_000_000
    at = F.unix_micros("date")
    dated = payments.where(
        F.col("subscription_payments_id").isNotNull() & F.col("date").isNotNull() & F.col("status").isin("failed", "success")
    ).select("subscription_id", "status", "date", at.alias("_at"), (at - F.pmod(at, F.lit(reach))).alias("_span"))
    none = F.lit(None).cast("bigint")
    successes = (
        dated.where("status = 'success' and subscription_id is not null")
        .groupBy("subscription_id", "_span")
        .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
        .select(
            "subscription_id",
            F.inline(
                F.array(
                    F.struct(F.col("_span"), F.col("_last"), none.alias("_next")),
                    F.struct((F.col("_span") - reach).alias("_span"), none.alias("_last"), F.col("_first").alias("_next")),
                )
            ),
        )
        .groupBy("subscription_id", "_span")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    followed = (F.col("_last") > F.col("_at")) | (F.col("_next") - F.col("_at") <= reach)
    failures = (
        dated.where("status = 'failed'")
        .join(successes, ["subscription_id", "_span"], "left")
        .withColumn("_recovered", F.coalesce(followed, F.lit(False)))
    )
    counts = failures.groupBy(_month()).agg(
        F.count(F.lit(1)).alias("failed"), F.count_if("_recovered").alias("recovered")
    )
    return counts.withColumn("recovery_rate", F.col("recovered") / F.col("failed"))


def monthly_recurring_revenue(subscriptions: DataFrame, prices: DataFrame, last_month: date) -> DataFrame:
    """Recurring revenue per month, plan and billing cycle, from agreed prices.

    A subscription runs from its start's month: to ``last_month`` while
    active, and to the month before its end's once cancelled or terminated.
    Its price in a month is the last one that holds before the month ends.
    Annual prices count a twelfth; a subscription without a price or billing
    cycle is counted as unpriced.

    Prices are first reduced to the last one of each month and turned into
    the stretches of months in which they hold, so a subscription's months
    are never compared with all its prices.
    """
    ended = F.add_months(month_start("end_date"), -1)
    until = F.when(F.col("status") == "active", F.lit(last_month)).when(
        F.col("status").isin("cancelled", "terminated") & F.col("end_date").isNotNull(), F.least(ended, F.lit(last_month))
    )
    running = (
        subscriptions.where(F.col("subscription_id").isNotNull())
        .withColumns({"_from": month_start("start_date"), "_until": until})
        .where(F.col("_from") <= F.col("_until"))
        .select("subscription_id", "subscription_type", "billing_period", "_from", "_until")
    )
    agreed = prices.where(F.col("valid_from").isNotNull() & F.col("price").isNotNull()).select(
        F.col("subscription_id").alias("_sid"),
        month_start(utc_date("valid_from")).alias("_valid"),
        F.struct("valid_from", "price_id", "price").alias("_agreed"),
    )
    steps = (
        running.join(agreed, (F.col("subscription_id") == F.col("_sid")) & (F.col("_valid") <= F.col("_until")), "left")
        .groupBy(*running.columns, F.greatest("_valid", "_from").alias("_step"))
        .agg(F.max("_agreed")["price"].alias("_price"))
    )
    own = Window.partitionBy("subscription_id").orderBy("_step")
    last = F.coalesce(F.add_months(F.lead("_step").over(own), -1), F.col("_until"))
    stretch = F.struct(F.col("_step").alias("_first"), last.alias("_last"), F.col("_price"))
    before = F.struct(F.col("_from").alias("_first"), F.add_months("_step", -1).alias("_last"), F.lit(None).cast("double").alias("_price"))
    unpriced = F.lag("_step").over(own).isNull() & (F.col("_step") > F.col("_from"))
    groups = ["month", "subscription_type", "billing_period"]
    priced = (
        steps.withColumn("_stretches", F.when(unpriced, F.array(before, stretch)).otherwise(F.array(stretch)))
        .select("subscription_type", "billing_period", F.inline("_stretches"))
        .withColumn("month", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))))
    )
    monthly = F.when(F.col("billing_period") == "annual", F.col("_price") / 12).when(
        F.col("billing_period") == "month", F.col("_price")
    )
    return priced.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(monthly.isNull()).alias("unpriced"),
        F.coalesce(F.sum(monthly), F.lit(0.0)).alias("recurring_revenue"),
    )


def _every_month(changes: DataFrame) -> DataFrame:
    """All calendar months from the first to the last of ``changes`` (month, ...), with their columns where they have any."""
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return months.join(changes, "month", "left")


def recognized_revenue_monthly(payments: DataFrame) -> DataFrame:
    """Revenue billed in each month, and earned in it when spread evenly over the days paid for.

    A payment gives at most four rows: its parts of the first and the last
    month, and two dated changes of the daily revenue in between, which are
    added up over the months afterwards. So a period of many years costs no
    more than one of a week. Without a usable period all is earned on the day
    of the payment; what hangs on a missing date goes to a NULL month.
    """
    revenue = F.col("total_excluding_tax")
    paid = payments.where(
        F.col("subscription_payments_id").isNotNull() & (F.col("status") == "success") & revenue.isNotNull()
    ).select(revenue.alias("revenue"), _month(), period_start("billing_period").alias("start"), period_end("billing_period").alias("end"))
    days = F.datediff("end", "start") + 1
    spread = F.coalesce(days > 0, F.lit(False))
    daily = F.col("revenue") / days
    first, last = month_start("start"), month_start("end")
    one = F.lit(1).cast("bigint")

    def part(month, earned=F.lit(0.0), rate=F.lit(0.0), running=F.lit(0).cast("bigint"), billed=F.lit(0.0), here=one):
        return F.struct(
            month.alias("month"), billed.alias("billed"), earned.alias("earned"), rate.alias("rate"), running.alias("running"), here.alias("here")
        )

    billed = part(F.col("month"), billed=F.col("revenue"))
    at_once = part(F.col("month"), earned=F.col("revenue"))
    within = part(first, earned=F.col("revenue"))
    opening = part(first, earned=daily * (F.datediff(F.add_months(first, 1), "start")))
    closing = part(last, earned=daily * (F.datediff("end", last) + 1))
    none = F.lit(0).cast("bigint")
    rising = part(F.add_months(first, 1), rate=daily, running=one, here=none)
    falling = part(last, rate=-daily, running=-one, here=none)
    parts = F.when(~spread, F.array(billed, at_once)).when(first == last, F.array(billed, within)).otherwise(
        F.array(billed, opening, closing, rising, falling)
    )
    names = ("billed", "earned", "rate", "running", "here")
    changes = stored(paid.select(F.explode(parts).alias("part")).select("part.*").groupBy("month").agg(*(F.sum(c).alias(c) for c in names)))
    # One row for each calendar month there is, so that a single task can add them up.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = _every_month(changes.where("month is not null")).select(
        "month", "billed", "earned", "here", F.sum("rate").over(before).alias("rate"), F.sum("running").over(before).alias("running")
    )
    in_month = F.when(F.col("running") > 0, F.col("rate") * F.datediff(F.add_months("month", 1), "month")).otherwise(0.0)
    dated = dated.where("here > 0 or running > 0").select(
        "month", F.coalesce("billed", F.lit(0.0)).alias("billed"), (F.coalesce("earned", F.lit(0.0)) + in_month).alias("recognized")
    )
    return dated.unionByName(changes.where("month is null").select("month", "billed", F.col("earned").alias("recognized")))


def recurring_revenue_movements(subscriptions: DataFrame, prices: DataFrame, last_month: date) -> DataFrame:
    """Each month's change in recurring revenue: new, expanded, contracted and churned subscriptions.

    Months and prices count as in ``monthly_recurring_revenue``. Each
    subscription gives a row only for months in which its price changes, starts
    or ends; sums over the months follow from those.
    """
    ended = F.add_months(month_start("end_date"), -1)
    until = F.when(F.col("status") == "active", F.lit(last_month)).when(
        F.col("status").isin("cancelled", "terminated") & F.col("end_date").isNotNull(), F.least(ended, F.lit(last_month))
    )
    cycles = F.when(F.col("billing_period") == "annual", 12).when(F.col("billing_period") == "month", 1)
    running = subscriptions.where(F.col("subscription_id").isNotNull()).select(
        "subscription_id", month_start("start_date").alias("_from"), until.alias("_until"), cycles.alias("_cycles")
    ).where("_from <= _until and _cycles is not null")
    agreed = prices.where(F.col("valid_from").isNotNull() & F.col("price").isNotNull()).select(
        "subscription_id", month_start(utc_date("valid_from")).alias("_valid"), F.struct("valid_from", "price_id", "price").alias("_agreed")
    )
    monthly = (
        agreed.join(running, "subscription_id")
        .where("_valid <= _until")
        .groupBy("subscription_id", "_until", "_cycles", F.greatest("_valid", "_from").alias("month"))
        .agg(F.max("_agreed")["price"].alias("price"))
        .withColumn("price", F.col("price") / F.col("_cycles"))
    )
    own = Window.partitionBy("subscription_id").orderBy("month")
    stepped = monthly.withColumns({"before": F.lag("price").over(own), "last": F.lead("month").over(own).isNull()})
    change = F.col("price") - F.col("before")
    zero, one = F.lit(0.0), F.lit(1).cast("bigint")
    step = F.struct(
        F.col("month"),
        F.when(F.col("before").isNull(), F.col("price")).otherwise(zero).alias("new_revenue"),
        F.when(change > 0, change).otherwise(zero).alias("expansion"),
        F.when(change < 0, -change).otherwise(zero).alias("contraction"),
        zero.alias("churned"),
        F.when(F.col("before").isNull(), one).otherwise(0 * one).alias("present"),
    )
    gone = F.struct(
        F.add_months("_until", 1).alias("month"), zero.alias("new_revenue"), zero.alias("expansion"), zero.alias("contraction"),
        F.col("price").alias("churned"), (-one).alias("present"),
    )
    steps = F.when(F.col("last") & (F.col("_until") < F.lit(last_month)), F.array(step, gone)).otherwise(F.array(step))
    end = F.struct(F.lit(last_month).alias("month"), *[zero.alias(c) for c in ("new_revenue", "expansion", "contraction", "churned")], (0 * one).alias("present"))
    names = ("new_revenue", "expansion", "contraction", "churned", "present")
    moved = stepped.select(F.explode(steps).alias("s")).select("s.*")
    # The last month is listed even if nothing changes in it.
    closing_month = stepped.limit(1).select(end.alias("s")).select("s.*")
    changes = stored(moved.unionByName(closing_month).groupBy("month").agg(*(F.sum(c).alias(c) for c in names)))
    months = _every_month(changes).na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("new_revenue") + F.col("expansion") - F.col("contraction") - F.col("churned")
    present = F.sum("present").over(so_far)
    return (
        months.withColumns({"_present": present, "closing": F.when(present > 0, F.sum(net).over(so_far)).otherwise(0.0)})
        .withColumns(
            {
                "opening": F.coalesce(F.lag("closing").over(Window.orderBy("month")), zero),
                "_before": F.coalesce(F.lag("_present").over(Window.orderBy("month")), F.lit(0)),
            }
        )
        .where("_present > 0 or _before > 0")
        .select("month", "opening", "new_revenue", "expansion", "contraction", "churned", "closing")
    )


def charge_reconciliation(payments: DataFrame, prices: DataFrame) -> DataFrame:
    """What each subscription was charged, compared with the price agreed at the time of each payment.

    Prices and payments are put in one order of time, in which only prices
    count: a payment's number is then that of the price due, and finds it by
    an equality join. So a subscription with very many payments or prices is
    spread over several tasks, and none are paired that don't belong together.
    Differences of up to half a cent are rounding.
    """
    paid = payments.where(
        F.col("subscription_payments_id").isNotNull()
        & F.col("subscription_id").isNotNull()
        & F.col("date").isNotNull()
        & (F.col("status") == "success")
        & (F.col("amount") >= 0)
    ).select("subscription_id", F.col("date").alias("at"), F.lit(0).alias("agreed"), F.col("subscription_payments_id").alias("id"), "amount")
    agreed = prices.where("subscription_id is not null and valid_from is not null and price is not null").select(
        "subscription_id", F.col("valid_from").alias("at"), F.lit(1).alias("agreed"), F.lit(None).cast("string").alias("id"),
        F.col("price").alias("amount"), "price_id",
    )
    events = paid.withColumn("price_id", F.lit(None).cast("bigint")).unionByName(agreed)
    order = [F.col("at"), F.col("agreed").desc(), F.col("price_id"), F.col("amount"), F.col("id")]
    numbered = stored(sequence_within_groups(events, ["subscription_id"], order, weight="agreed"))
    due = numbered.where("agreed = 1").select(
        F.col("subscription_id").alias("_sid"), F.col(POSITION).alias("_number"), F.col("amount").alias("price")
    )
    same = (F.col("subscription_id") == F.col("_sid")) & (F.col(POSITION) == F.col("_number"))
    missing = F.col("price") - F.col("amount")
    return (
        numbered.where("agreed = 0")
        .join(due, same, "left")
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("price").isNull()).alias("unpriced"),
            F.coalesce(F.sum(F.when(missing > 0.005, missing)), F.lit(0.0)).alias("undercharged"),
            F.coalesce(F.sum(F.when(missing < -0.005, -missing)), F.lit(0.0)).alias("overcharged"),
        )
    )
