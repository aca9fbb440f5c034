"""Weekly churn, validation and flattening on hand-built rows."""

from pyspark.sql import functions as F

from helpers import d, frame, ts
from ledgerline.plans import churn, invoicing, production, quality, revenue, staging
from ledgerline.schemas import INVOICES, SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS

T1, T2 = ts("2024-09-01 02:00:00"), ts("2024-09-08 02:00:00")


def test_weekly_churn_counts_and_order(spark):
    rows = [
        {"subscription_id": "S1", "status": "active", "start_date": ts("2023-01-01 10:00:00")},
        {"subscription_id": "S2", "status": "terminated", "start_date": ts("2023-12-31 10:00:00")},
        {"subscription_id": "S3", "status": "active", "start_date": ts("2024-01-01 10:00:00")},
        {"subscription_id": "S4", "status": "cancelled", "start_date": ts("2024-01-06 10:00:00")},
        {"subscription_id": "S5", "status": "active", "start_date": ts("2024-01-07 10:00:00")},
        {"subscription_id": "S6", "status": None, "start_date": ts("2024-12-30 10:00:00")},
        {"subscription_id": "S7", "status": "active", "start_date": None},
        {"subscription_id": "S8", "status": "paused", "start_date": ts("2024-12-30 11:00:00")},
    ]
    rows = [dict(r, extraction_date=T1) for r in rows]
    current = production.publish_subscriptions(frame(spark, SUBSCRIPTIONS, rows))
    report = [tuple(r) for r in churn.weekly_churn(current).collect()]
    assert report == [
        (2024, 52, 0, 0, 0),
        (2024, 1, 1, 0, 0),
        (2024, 0, 1, 1, 0),
        (2023, 53, 0, 0, 1),
        (2023, 1, 1, 0, 0),
    ]


def test_validation_nulls_values_and_keeps_rows(spark):
    rows = [
        {"subscription_id": "A", "status": "active", "subscription_type": "pro", "billing_period": "month", "extraction_date": T1},
        {"subscription_id": "A", "status": "Active", "subscription_type": "PRO", "billing_period": "monthly", "extraction_date": T2},
        {"subscription_id": "B", "status": "terminated", "subscription_type": "starter", "billing_period": "annual",
         "start_date": ts("2024-01-07 04:30:00"), "extraction_date": T1},
    ]
    got = {r.subscription_id: r for r in production.publish_subscriptions(frame(spark, SUBSCRIPTIONS, rows)).collect()}
    assert (got["A"].status, got["A"].subscription_type, got["A"].billing_period) == (None, None, None)
    assert (got["B"].status, got["B"].subscription_type, got["B"].billing_period) == ("terminated", None, "annual")
    assert got["B"].start_date == d("2024-01-07")
    payments = frame(spark, SUBSCRIPTION_PAYMENTS, [
        {"subscription_payments_id": "P1", "status": "refunded", "extraction_date": T1},
        {"subscription_payments_id": "P2", "status": "SUCCESS", "extraction_date": T1},
        {"subscription_payments_id": "P3", "status": "failed", "extraction_date": T1},
    ])
    statuses = {r[0]: r[1] for r in production.publish_subscription_payments(payments).select("subscription_payments_id", "status").collect()}
    assert statuses == {"P1": None, "P2": None, "P3": "failed"}


def item(name, quantity=1, price=2.0):
    return (name, quantity, price)


def _invoices(spark):
    rows = [
        {"invoice_id": "I1", "company_id": "C", "list_of_items": [item("a"), item("b")], "extraction_date": T1},
        {"invoice_id": "I2", "company_id": "C", "list_of_items": [item("a"), item("a")], "extraction_date": T1},
        {"invoice_id": "I3", "company_id": "C", "list_of_items": [], "extraction_date": T1},
        {"invoice_id": "I4", "company_id": "C", "list_of_items": None, "extraction_date": T1},
        {"invoice_id": "I5", "company_id": "C", "list_of_items": [item("x", 1, None)], "extraction_date": T1},
        {"invoice_id": "I6", "company_id": "C", "list_of_items": [item("z")], "extraction_date": T1},
        {"invoice_id": "I6", "company_id": "C", "list_of_items": [item("z")], "extraction_date": T2},
    ]
    return frame(spark, INVOICES, rows)


def test_flattening_counts(spark):
    raw = _invoices(spark)
    per_invoice = {r[0]: r[1] for r in staging.stage_invoice_items(raw).groupBy("invoice_id").count().collect()}
    assert per_invoice == {"I1": 2, "I2": 2, "I5": 1, "I6": 2}
    latest = {r[0]: r[1] for r in staging.stage_invoice_items_latest(raw).groupBy("invoice_id").count().collect()}
    assert latest == {"I1": 2, "I2": 2, "I5": 1, "I6": 1}
    ids = sorted(r.item_id for r in production.publish_items(staging.stage_invoices(raw)).collect())
    assert ids == ["I1:0", "I1:1", "I2:0", "I2:1", "I5:0", "I6:0"]


def test_items_row_count_is_sum_of_list_lengths(spark):
    raw = _invoices(spark)
    expected = raw.select(F.sum(F.size(F.coalesce("list_of_items", F.array())))).first()[0]
    assert staging.stage_invoice_items(raw).count() == expected


def test_invoice_totals_and_anomalies(spark):
    rows = [{
        "invoice_id": "I", "company_id": "C",
        "list_of_items": [("a", 2, 1.5), ("b", None, 3.0), ("c", 0, 1.0), ("d", 1, -1.0), ("e", 1, None)],
        "list_of_payments": [(1.0, ts("2024-01-01 00:00:00")), (None, None)],
        "extraction_date": T1,
    }]
    current = staging.stage_invoices(frame(spark, INVOICES, rows))
    (t,) = invoicing.invoice_totals(current).collect()
    assert (t.item_count, t.items_total, t.payment_count, t.paid_total, t.balance) == (5, 3.0 + 0.0 - 1.0, 2, 1.0, 1.0)
    issues = {r.name: (r.position, r.issue) for r in quality.invoice_item_anomalies(current).collect()}
    assert issues == {"b": (1, "quantity_missing"), "c": (2, "quantity_not_positive"),
                      "d": (3, "price_negative"), "e": (4, "price_missing")}


def test_change_log_and_history_intervals(spark):
    from ledgerline.plans import history

    rows = [
        {"subscription_id": "S", "status": "active", "extraction_date": ts("2024-09-01 02:00:00")},
        {"subscription_id": "S", "status": "active", "extraction_date": ts("2024-09-08 02:00:00")},
        {"subscription_id": "S", "status": "cancelled", "extraction_date": ts("2024-09-15 02:00:00")},
        {"subscription_id": "S", "status": "cancelled", "extraction_date": ts("2024-09-15 02:00:00")},
        {"subscription_id": "S", "status": "active", "extraction_date": ts("2024-09-22 02:00:00")},
    ]
    raw = frame(spark, SUBSCRIPTIONS, rows)
    log = [(r.old_status, r.new_status, list(r.changed_columns)) for r in history.subscription_change_log(raw).orderBy("extraction_date").collect()]
    assert log == [("active", "cancelled", ["status"]), ("cancelled", "active", ["status"])]
    runs = history.subscription_history_scd2(raw).orderBy("valid_from").collect()
    assert [(r.status, r.is_current) for r in runs] == [("active", False), ("cancelled", False), ("active", True)]
    assert runs[0].valid_to == runs[1].valid_from


def test_churn_counts_add_up_to_dated_valid_subscriptions(spark, data_root):
    import os

    from ledgerline import jobs

    folder = os.path.join(data_root, "sf0.01")
    current = jobs.current_subscriptions(spark, folder)
    expected = current.where(F.col("start_date").isNotNull() & F.col("status").isNotNull()).count()
    totals = churn.weekly_churn(current).agg(
        F.sum(F.col("total_new_subscriptions") + F.col("total_cancelled_subscriptions")
              + F.col("total_terminated_subscriptions"))
    ).first()[0]
    assert totals == expected
    periods = production.derive_payment_periods(jobs.current_payments(spark, folder))
    assert periods.count() == jobs.current_payments(spark, folder).count()


def test_charges_against_the_prices_of_their_time(spark):
    def at(day):
        return ts(f"2024-09-{day:02} 00:00:00")

    paid = [("s", 1, 9.0), ("s", 5, 10.0), ("s", 6, 9.996), ("s", 10, 10.0), ("s", 12, 20.5), ("t", 1, 5.0), ("s", 12, None), ("s", 12, -1.0), (None, 12, 1.0)]
    payments = frame(
        spark,
        SUBSCRIPTION_PAYMENTS,
        [{"subscription_payments_id": str(i), "subscription_id": s, "date": at(d), "amount": a, "status": "success"} for i, (s, d, a) in enumerate(paid)]
        + [{"subscription_payments_id": "f", "subscription_id": "u", "date": at(1), "amount": 1.0, "status": "failed"}],
    )
    # From the 10th on, two prices hold from the same instant: the later agreement counts.
    agreed = [(1, "s", at(5), 10.0), (1, "s", at(5), 10.0), (3, "s", at(10), 20.0), (2, "s", at(10), 99.0), (4, "s", None, 1.0), (5, "s", at(11), None), (6, None, at(1), 1.0)]
    prices = spark.createDataFrame(agreed, "price_id bigint, subscription_id string, valid_from timestamp, price double")
    got = {tuple(r) for r in revenue.charge_reconciliation(payments, prices).collect()}
    assert got == {("s", 5, 1, 10.0, 0.5), ("t", 1, 1, 0.0, 0.0)}
