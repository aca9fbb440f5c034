"""Writes that stop half-way, and values at the edges of their types."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from helpers import frame, ts
from ledgerline.functions import utc_date
from ledgerline.operators import rank_versions
from ledgerline.plans import flows, incremental
from ledgerline.plans.incremental import merge_by_key, read_keyed_table, write_keyed_table
from ledgerline.schemas import SUBSCRIPTIONS, USERS
from ledgerline.sources.documents import parse_export
from ledgerline.sources.tables import leftovers, replace_table, restore_table, scratch_name


@pytest.mark.parametrize("stopped", [False, True])
def test_the_old_table_comes_back_after_a_failed_swap(spark, zones, monkeypatch, stopped):
    name = zones.raw_table("swapped")
    replace_table(spark.createDataFrame([(1,)], "x int"), name)
    plain, renames = SparkSession.sql, []

    def breaking(self, query, *args, **kwargs):
        if "RENAME TO" in query:
            renames.append(query)
            if len(renames) == 2 or stopped and len(renames) > 2:
                raise RuntimeError("stopped")
        return plain(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", breaking)
    with pytest.raises(RuntimeError):
        replace_table(spark.createDataFrame([(2,)], "x int"), name)
    monkeypatch.undo()
    if stopped:
        replace_table(spark.createDataFrame([(3,)], "x int"), name)
    assert [r.x for r in spark.table(name).collect()] == [3 if stopped else 1]


def test_a_row_that_does_not_fit_leaves_the_keyed_table_alone(spark, zones):
    name = zones.production_table("keyed")
    write_keyed_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), name, "k")
    with pytest.raises(Exception):
        write_keyed_table(spark.createDataFrame([("a", 2**40)], "k string, v bigint"), name, "k")
    assert sorted(tuple(r) for r in read_keyed_table(spark, name).collect()) == [("a", 1), ("b", 2)]


def test_a_restart_completes_a_batch_stored_in_part(spark, zones):
    # Made-up export lines.
    lines = spark.createDataFrame(
        [("User", f'{{"User_ID": "u{i}"}}') for i in range(4)] + [("User", "{"), ("", "x"), (None, "y")],
        "collection string, line string",
    )
    at = datetime(2024, 9, 29, tzinfo=timezone.utc)
    old = frame(spark, USERS, [{"user_id": "old", "extraction_date": ts("2024-01-01 00:00:00")}])
    table = zones.raw_table("users")
    replace_table(old, table)
    flows.ingest_collections(spark, lines, zones, at)
    replace_table(spark.table(table).where("user_id in ('old', 'u0')"), table)
    for _ in range(2):
        flows.ingest_collections(spark, lines, zones, at)
        users = sorted(r.user_id for r in spark.table(table).collect())
        assert users == ["old", "u0", "u1", "u2", "u3"]
        assert spark.table(zones.raw_table("rejects")).count() == 3


def test_deliveries_of_one_stamp_do_not_replace_each_other(spark, zones):
    # Made-up export lines.
    at, schema = datetime(2024, 9, 29, tzinfo=timezone.utc), "collection string, line string"
    one = spark.createDataFrame([("User", '{"User_ID": "u"}'), ("User", "{"), ("User", "[")], schema)
    two = spark.createDataFrame([("Company", '{"Company_ID": "c"}'), ("Company", "x")], schema)
    for lines in (one, two, one):
        flows.ingest_collections(spark, lines, zones, at)
    assert [spark.table(zones.raw_table(t)).count() for t in ("users", "companies", "rejects")] == [1, 1, 3]


def test_a_repeated_full_run_appends_child_rows_once(spark, zones):
    line = '{"Invoice_ID": "i", "it": [{"name": "a", "quantity": 1, "price": 1.0}], "pm": [{"amount": 1.0}]}'
    lines = spark.createDataFrame([("Invoice", line)], "collection string, line string")
    for _ in range(2):
        flows.full_refresh_run(spark, zones, lines, datetime(2024, 9, 29, tzinfo=timezone.utc))
        assert [spark.table(zones.staging_table(t)).count() for t in ("invoice_items", "invoice_payments")] == [1, 1]


def test_the_newest_table_set_aside_comes_back_and_the_others_go(spark, zones):
    name = zones.raw_table("twice")
    for x in (1, 2, 3):
        replace_table(spark.createDataFrame([(x,)], "x int"), scratch_name(name, "old"))
    restore_table(spark, name)
    assert spark.table(name).first().x == 3
    replace_table(spark.createDataFrame([(4,)], "x int"), name)
    assert not leftovers(spark, name, "old") + leftovers(spark, name, "new")


def test_a_merge_that_stopped_while_overwriting_is_finished(spark, zones, monkeypatch):
    name = zones.production_table("merged")
    write_keyed_table(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), name, "k")
    monkeypatch.setattr(incremental, "_overwrite", lambda spark, name, *rest: spark.sql(f"TRUNCATE TABLE {name}"))
    merge_by_key(spark.createDataFrame([("a", 2), ("b", 2)], "k string, v int"), name, "k")
    monkeypatch.undo()
    merge_by_key(spark.createDataFrame([("c", 3)], "k string, v int"), name, "k")
    assert sorted(tuple(r) for r in read_keyed_table(spark, name).collect()) == [("a", 2), ("b", 2), ("c", 3)]


def test_a_failed_append_leaves_both_child_tables_alone(spark, zones, small_dir, monkeypatch):
    flows.attach_raw_history(spark, zones, small_dir)
    flows.refresh_staging(spark, zones)
    tables = [zones.staging_table(t) for t in ("invoice_items", "invoice_payments")]
    before = [spark.table(t).count() for t in tables]
    plain = flows.insert_columns

    def breaking(df, name, columns=None):
        if name == tables[1]:
            raise RuntimeError("stopped")
        plain(df, name, columns)

    monkeypatch.setattr(flows, "insert_columns", breaking)
    with pytest.raises(RuntimeError):
        flows.refresh_staging(spark, zones)
    assert before[0] > 0 and [spark.table(t).count() for t in tables] == before


def test_far_future_dates(spark):
    far = datetime(9999, 12, 31, tzinfo=timezone.utc)
    rows = frame(spark, SUBSCRIPTIONS, [{"subscription_id": "s", "end_date": ts("2024-01-01 00:00:00"), "extraction_date": ts("2024-02-01 00:00:00")}])
    rows = rows.withColumn("end_date", F.lit("9999-12-31T00:00:00Z").cast("timestamp"))
    assert rank_versions(rows, SUBSCRIPTIONS.key).select(F.unix_seconds("end_date")).first()[0] == int(far.timestamp())
    last = F.lit("9999-12-31T23:59:59.999999Z").cast("timestamp")
    assert str(spark.range(1).select(utc_date(last).cast("string")).first()[0]) == "9999-12-31"


def test_a_whole_number_beyond_bigint_is_rejected(spark):
    line = '{"Invoice_ID": "i", "it": [{"name": "a", "quantity": 99999999999999999999, "price": 1.0}]}'
    parsed = parse_export(spark.createDataFrame([("Invoice", line)], "collection string, line string"))
    assert parsed.select("_reason").first()[0] == "wrong_type"
