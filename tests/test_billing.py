"""Billing reports against plain searches over made-up payments and prices."""

import random
from datetime import date, timedelta
from statistics import median

from helpers import frame, ts
from ledgerline.plans import models, revenue
from ledgerline.schemas import SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS

START = ts("2024-01-01 00:00:00")


def _payments(spark, rows):
    names = ("subscription_payments_id", "subscription_id", "date", "status", "amount")
    return frame(spark, SUBSCRIPTION_PAYMENTS, [dict(zip(names, r)) for r in rows])


def test_recovered_failures(spark):
    rng = random.Random(3)
    day = timedelta(days=1)
    rows = [
        (str(i), rng.choice(["a", "b", "c", "busy", "busy", None]), START + rng.randrange(400) * day, rng.choice(["failed", "failed", "success"]), 1.0)
        for i in range(150)
    ]
    tick = timedelta(microseconds=1)
    # A success after exactly 30 days counts; one at the same instant, or a microsecond too late, does not.
    for name, gap in (("edge", 30 * day), ("same", 0 * day), ("late", 30 * day + tick), ("next", tick)):
        rows += [(name, name, START + 500 * day, "failed", 1.0), (name + "2", name, START + 500 * day + gap, "success", 1.0)]
    rows += [(None, "a", START, "failed", 1.0), ("undated", "a", None, "failed", 1.0)]
    expected = {}
    for key, sub, at, status, _ in rows:
        if key and at and status == "failed":
            later = any(s == "success" and x == sub and x and y and timedelta(0) < y - at <= 30 * day for _, x, y, s, _ in rows)
            counts = expected.setdefault(at.date().replace(day=1), [0, 0])
            counts[0] += 1
            counts[1] += later
    got = {r.month: [r.failed, r.recovered] for r in revenue.dunning_recovery(_payments(spark, rows)).collect()}
    assert got == expected
    assert got[(START + 500 * day).date().replace(day=1)] == [4, 2]


def test_amounts_far_from_the_median(spark):
    rng = random.Random(5)
    rows = [(str(i), rng.choice("abcde"), START, "success", rng.choice([-9.0, 0.0, 1.0, 2.5, 3.0, 10.0, 40.0])) for i in range(120)]
    rows += [("even1", "even", START, "failed", 1.0), ("even2", "even", START, "failed", 8.0), ("one", "one", START, None, 5.0), ("none", "one", START, None, None)]
    amounts = {}
    for _, sub, _, _, amount in rows:
        if amount is not None:
            amounts.setdefault(sub, []).append(amount)
    expected = set()
    for key, sub, _, _, amount in rows:
        middle = median(amounts[sub])
        if amount is not None and (amount * middle < 0 or abs(amount) > 3 * abs(middle) or abs(amount) < abs(middle) / 3):
            expected.add((key, sub, amount, middle))
    assert {tuple(r) for r in revenue.payment_amount_outliers(_payments(spark, rows)).collect()} == expected
    assert ("even1", "even", 1.0, 4.5) in expected


def test_recurring_revenue_of_each_month(spark):
    def at(text):
        return ts(text + " 00:00:00")

    names = ("subscription_id", "status", "start_date", "end_date", "subscription_type", "billing_period")
    rows = [
        ("s", "active", at("2024-02-10"), None, "pro", "month"),
        ("t", "cancelled", at("2024-01-05"), at("2024-03-20"), "pro", "annual"),
        ("u", "active", at("2024-04-01"), None, "pro", "month"),
    ]
    subscriptions = frame(spark, SUBSCRIPTIONS, [dict(zip(names, r)) for r in rows])
    # "s" has a price from March on, raised twice in April; "t" had two before it began; "u" has none.
    agreed = [(1, "s", at("2024-03-31"), 10.0), (2, "s", at("2024-04-02"), 15.0), (3, "s", at("2024-04-30"), 20.0), (4, "s", at("2024-06-01"), 99.0),
              (5, "t", at("2023-01-01"), 60.0), (6, "t", at("2023-05-01"), 120.0)]
    prices = spark.createDataFrame(agreed, "price_id bigint, subscription_id string, valid_from timestamp, price double")
    got = revenue.monthly_recurring_revenue(subscriptions, prices, date(2024, 5, 1)).collect()
    assert {(r.month.month, r.billing_period): (r.subscriptions, r.unpriced, r.recurring_revenue) for r in got} == {
        (1, "annual"): (1, 0, 10.0),
        (2, "annual"): (1, 0, 10.0),
        (2, "month"): (1, 1, 0.0),
        (3, "month"): (1, 0, 10.0),
        (4, "month"): (2, 1, 20.0),
        (5, "month"): (2, 1, 20.0),
    }


def test_risk_is_scored_by_models_that_have_not_seen_the_subscription(spark):
    rng = random.Random(9)
    names = ("subscription_id", "status", "start_date", "subscription_type")
    rows = [(str(i), rng.choice(["active", "cancelled"]), START - timedelta(days=rng.randrange(900)), rng.choice(["pro", "started"])) for i in range(80)]

    def scores(rows):
        subscriptions = frame(spark, SUBSCRIPTIONS, [dict(zip(names, r)) for r in rows])
        found = models.churn_risk_scores(subscriptions, _payments(spark, []), START, folds=2)
        return {r.subscription_id: r.churn_risk for r in found.collect()}

    folds = {r[0]: r[1] for r in spark.range(80).selectExpr("string(id)", "pmod(xxhash64(string(id)), 2)").collect()}
    changed = [(i, "cancelled" if folds[i] == 0 and int(i) % 3 == 0 else status, *rest) for i, status, *rest in rows]
    before, after = scores(rows), scores(changed)
    same = [i for i in after if folds[i] == 0]
    assert same and len(after) < len(before)
    assert all(abs(before[i] - after[i]) < 1e-9 for i in same)
    assert scores([(*rows[0][:1], "active", *rows[0][2:])]) == {"0": None}
