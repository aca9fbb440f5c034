"""End-to-end flows: ingest twice, rebuild, rerun, restart."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import frame, ts
from ledgerline.plans import flows
from ledgerline.schemas import ENTITIES, INVOICES, SUBSCRIPTIONS
from ledgerline.sources.tables import replace_table

FIRST = datetime(2024, 9, 1, 2, 0, tzinfo=timezone.utc)
SECOND = datetime(2024, 9, 8, 2, 0, tzinfo=timezone.utc)


def export(spark, docs):
    return spark.createDataFrame(docs, "collection string, line string")


# Made-up export documents for the tests.
BATCH_ONE = [
    ("User", '{"User_ID": "u1", "email": "a@x.test", "dci": "c1"}'),
    ("Company", '{"Company_ID": "c1", "owner": "u1", "c": "Acme"}'),
    ("Subscription", '{"Subscription_ID": "s1", "ui": "c1", "status": "active", "subType": "pro", '
                     '"billingPeriod": "month", "startDate": "2024-01-07T10:00:00Z"}'),
    ("Invoice", '{"Invoice_ID": "i1", "ui": "c1", "it": [{"name": "n", "quantity": 1, "price": 2.0}], "pm": []}'),
    ("Subscription_Payments", '{"Subscription_Payments_ID": "p1", "Subscription_ID": "s1", '
                              '"billingPeriod": "20240107 - 20240206", "amount": 10, "status": "pending"}'),
    ("Invoice", '{"Invoice_ID": "bad", "it": "oops"}'),
    ("User", ""),
]
BATCH_TWO = [
    ("Subscription", '{"Subscription_ID": "s1", "ui": "c1", "status": "cancelled", "subType": "pro", '
                     '"billingPeriod": "month", "startDate": "2024-01-07T10:00:00Z"}'),
    ("Invoice", '{"Invoice_ID": "i1", "ui": "c1", "it": [{"name": "n", "quantity": 1, "price": 2.0}], "pm": []}'),
    ("Subscription_Payments", '{"Subscription_Payments_ID": "p1", "Subscription_ID": "s1", '
                              '"billingPeriod": "20240107 - 20240206", "amount": 10, "status": "success"}'),
]


def counts(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_two_snapshots_end_to_end(spark, zones):
    first = counts(flows.ingest_collections(spark, export(spark, BATCH_ONE), zones, FIRST))
    assert first["Invoice"] == (1, 1) and first["User"] == (1, 1) and first["Company"] == (1, 0)
    flows.ingest_collections(spark, export(spark, BATCH_TWO), zones, SECOND)
    assert spark.table(zones.raw_table("rejects")).count() == 2
    staged = counts(flows.refresh_staging(spark, zones))
    assert staged["subscriptions"] == (1,) and staged["invoice_items"] == (2,)
    produced = counts(flows.refresh_production(spark, zones))
    assert produced["subscriptions"] == (1, 0)
    periods = flows.refresh_billing_periods(spark, zones).collect()
    assert [(r.start_date.isoformat(), "status" in r.asDict()) for r in periods] == [("2024-01-07", False)]
    report = [tuple(r) for r in flows.refresh_churn_report(spark, zones).collect()]
    assert report == [(2024, 1, 0, 1, 0)]
    again = [tuple(r) for r in flows.refresh_churn_report(spark, zones).collect()]
    assert again == report
    assert flows.refresh_billing_periods(spark, zones).count() == 1


def test_ingest_restart_loads_each_line_once(spark, zones):
    lines = export(spark, BATCH_ONE)
    flows.ingest_collections(spark, lines, zones, FIRST)
    flows.ingest_collections(spark, lines, zones, FIRST)
    for ent in ENTITIES:
        assert spark.table(zones.raw_table(ent.name)).where(F.col("extraction_date").isNotNull()).count() == 1
    assert spark.table(zones.raw_table("rejects")).count() == 2
    stamps = spark.table(zones.raw_table("subscriptions")).select("extraction_date").distinct().collect()
    assert [r[0] for r in stamps] == [datetime(2024, 9, 1, 2, 0)]


def test_child_tables_append_raw_versus_replace_latest(spark, zones):
    item = [("n", 1, 2.0)]
    raw = frame(spark, INVOICES, [
        {"invoice_id": "i6", "list_of_items": item, "extraction_date": ts("2024-09-01 02:00:00")},
        {"invoice_id": "i6", "list_of_items": item, "extraction_date": ts("2024-09-08 02:00:00")},
    ])
    for ent in ENTITIES:
        source = raw if ent is INVOICES else spark.createDataFrame([], ent.schema)
        replace_table(source.limit(1) if ent is INVOICES else source, zones.raw_table(ent.name))
    flows.refresh_staging(spark, zones)
    replace_table(raw, zones.raw_table(INVOICES.name))
    flows.refresh_staging(spark, zones)
    assert spark.table(zones.staging_table("invoice_items")).count() == 3
    flows.refresh_staging(spark, zones, children="replace_latest")
    flows.refresh_staging(spark, zones, children="replace_latest")
    assert spark.table(zones.staging_table("invoice_items")).count() == 1


def test_failed_refresh_leaves_tables_readable(spark, zones):
    flows.ingest_collections(spark, export(spark, BATCH_ONE), zones, FIRST)
    flows.refresh_staging(spark, zones)
    before = spark.table(zones.staging_table("subscriptions")).collect()
    with pytest.raises(Exception):
        replace_table(
            spark.table(zones.raw_table(SUBSCRIPTIONS.name)).withColumn("x", F.col("status").cast("int")),
            zones.staging_table("subscriptions"),
        )
    assert spark.table(zones.staging_table("subscriptions")).collect() == before
