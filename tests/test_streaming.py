"""Streams: arrivals in several triggers, replays and late rows."""


from helpers import frame, plain, ts
from ledgerline.plans import churn, production, staging
from ledgerline.schemas import SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS
from ledgerline.streaming import streams


def _drop(spark, folder, ent, rows, name):
    frame(spark, ent, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _rows_sorted(df):
    return sorted(plain(df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_latest_and_churn_streams_match_batch(spark, tmp_path, zones):
    folder = str(tmp_path / "incoming")
    old = ts("2024-09-01 02:00:00")
    new = ts("2024-09-08 02:00:00")
    first = [
        {"subscription_id": "s1", "status": "active", "start_date": ts("2024-01-07 10:00:00"), "extraction_date": new},
        {"subscription_id": "s2", "status": "active", "start_date": ts("2024-01-08 10:00:00"), "extraction_date": old},
        {"subscription_id": None, "status": "terminated", "start_date": ts("2023-05-01 10:00:00"), "extraction_date": old},
    ]
    second = [
        {"subscription_id": "s1", "status": "cancelled", "start_date": ts("2024-01-07 10:00:00"), "extraction_date": old},
        {"subscription_id": "s2", "status": "Paused", "start_date": ts("2024-01-08 10:00:00"), "extraction_date": new},
    ]
    table = zones.production_table("current")
    report = zones.production_table("churn_live")
    for i, rows in enumerate([first, second]):
        _drop(spark, folder, SUBSCRIPTIONS, rows, f"part{i}")
        stream = streams.read_stream(spark, folder + "/*", SUBSCRIPTIONS.schema)
        streams.latest_versions_stream(stream, SUBSCRIPTIONS, table, str(tmp_path / "ck1")).awaitTermination()
        streams.weekly_churn_stream(stream, report, str(tmp_path / "ck2")).awaitTermination()
    for _ in range(2):
        stream = streams.read_stream(spark, folder + "/*", SUBSCRIPTIONS.schema)
        streams.latest_versions_stream(stream, SUBSCRIPTIONS, table, str(tmp_path / "ck1")).awaitTermination()
        streams.weekly_churn_stream(stream, report, str(tmp_path / "ck2")).awaitTermination()
    everything = frame(spark, SUBSCRIPTIONS, first + second)
    batch_latest = staging.stage_subscriptions(everything)
    live = spark.table(table).drop("_bucket")
    assert _rows_sorted(live) == _rows_sorted(batch_latest)
    batch_report = churn.weekly_churn(production.publish_subscriptions(everything))
    assert _rows_sorted(streams.read_report(spark, report)) == _rows_sorted(batch_report)
    assert {r.status for r in live.collect()} == {"active", "Paused", "terminated"}


def test_payment_status_moves_between_counts(spark, tmp_path, zones):
    folder = str(tmp_path / "payments")
    day = ts("2024-03-01 10:00:00")
    rows = [[{"subscription_payments_id": "p", "date": day, "status": "pending", "extraction_date": ts("2024-09-01 02:00:00")}],
            [{"subscription_payments_id": "p", "date": day, "status": "success", "extraction_date": ts("2024-09-08 02:00:00")}]]
    report = zones.production_table("daily")
    for i, batch in enumerate(rows):
        _drop(spark, folder, SUBSCRIPTION_PAYMENTS, batch, f"part{i}")
        stream = streams.read_stream(spark, folder + "/*", SUBSCRIPTION_PAYMENTS.schema)
        streams.daily_payment_status_stream(stream, report, str(tmp_path / "ck")).awaitTermination()
    got = streams.read_report(spark, report).select("pending", "success", "failed", "invalid").collect()
    assert [tuple(r) for r in got] == [(0, 1, 0, 0)]


def test_invoice_items_stream_is_exactly_once(spark, tmp_path):
    from ledgerline.schemas import INVOICES

    folder = str(tmp_path / "invoices")
    rows = [{"invoice_id": "i", "list_of_items": [("a", 1, 1.0), ("a", 1, 1.0)], "extraction_date": ts("2024-09-01 02:00:00")}]
    _drop(spark, folder, INVOICES, rows, "part0")
    out = str(tmp_path / "items")
    for _ in range(2):
        stream = streams.read_stream(spark, folder + "/*", INVOICES.schema)
        streams.invoice_items_stream(stream, out, str(tmp_path / "ck")).awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_ingest_stream_loads_each_line_once(spark, tmp_path, zones):
    folder = str(tmp_path / "exports")
    schema = "collection string, line string"
    # Made-up export lines for the test.
    first = [("User", '{"User_ID": "u1", "email": "a@x.test"}'), ("User", "{bad")]
    second = [("User", '{"User_ID": "u2", "email": "b@x.test"}'), ("Company", '{"Company_ID": "c1", "c": "Acme"}')]
    checkpoint = str(tmp_path / "ck")
    for i, rows in enumerate([first, second, []]):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i}")
        stream = streams.read_stream(spark, folder + "/*", spark.createDataFrame([], schema).schema)
        streams.ingest_stream(stream, zones, checkpoint).awaitTermination()
    counts = {r.collection: (r.loaded, r.rejected) for r in streams.ingest_counts(spark, zones).collect()}
    assert counts["User"] == (2, 1) and counts["Company"] == (1, 0) and counts["Invoice"] == (0, 0)
    users = spark.table(zones.raw_table("users"))
    assert sorted(r.user_id for r in users.collect()) == ["u1", "u2"]
    assert users.select("extraction_date").distinct().count() == 2
    assert spark.table(zones.raw_table("rejects")).count() == 1


def _in_two_files(spark, folder, ent, rows):
    frame(spark, ent, rows).repartition(2).write.parquet(f"{folder}/{ent.raw_table}.parquet")


def test_daily_payments_stream_from_a_table_of_several_files(spark, tmp_path):
    from ledgerline import jobs

    day, stamp = ts("2024-03-01 10:00:00"), ts("2024-09-01 02:00:00")
    rows = [{"subscription_payments_id": f"p{i}", "date": day, "status": "success", "extraction_date": stamp} for i in range(4)]
    _in_two_files(spark, tmp_path, SUBSCRIPTION_PAYMENTS, rows)
    got = jobs.stream_daily_payment_status(spark, str(tmp_path)).drop("day").collect()
    assert [tuple(r) for r in got] == [(0, 4, 0, 0)]


def test_export_lines_stream_from_a_table_of_several_files(spark, tmp_path):
    from ledgerline import jobs

    # Made-up export lines for the test.
    rows = [("User", f'{{"User_ID": "u{i}", "email": "a@x.test"}}') for i in range(4)]
    spark.createDataFrame(rows, "collection string, line string").repartition(2).write.parquet(f"{tmp_path}/export_lines.parquet")
    counts = {r.collection: (r.loaded, r.rejected) for r in jobs.stream_ingest_export_lines(spark, str(tmp_path)).collect()}
    assert counts["User"] == (4, 0) and counts["Company"] == (0, 0)


def test_invoice_items_stream_from_a_table_of_several_files(spark, tmp_path):
    from ledgerline import jobs
    from ledgerline.schemas import INVOICES

    rows = [{"invoice_id": f"i{n}", "list_of_items": [("a", 1, 1.0), ("b", 2, 1.0)]} for n in range(4)]
    _in_two_files(spark, tmp_path, INVOICES, rows)
    assert jobs.stream_invoice_items(spark, str(tmp_path)).count() == 8


def test_weekly_churn_stream_from_a_table_of_several_files(spark, tmp_path):
    from ledgerline import jobs

    start, stamp = ts("2024-01-07 10:00:00"), ts("2024-09-01 02:00:00")
    rows = [{"subscription_id": f"s{i}", "status": "active", "start_date": start, "extraction_date": stamp} for i in range(4)]
    _in_two_files(spark, tmp_path, SUBSCRIPTIONS, rows)
    assert [tuple(r) for r in jobs.stream_weekly_churn(spark, str(tmp_path)).collect()] == [(2024, 1, 4, 0, 0)]
