"""Keyed merges rewrite only touched buckets; drift appends add columns."""

import os
from datetime import datetime, timezone

import pytest

from ledgerline.__main__ import job_names
from ledgerline.plans import incremental
from ledgerline.plans.flows import run_together
from ledgerline.schemas import COMPANIES, SUBSCRIPTIONS
from ledgerline.sources.tables import replace_table


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        if os.path.basename(folder).startswith("_bucket="):
            found[os.path.basename(folder)] = sorted(n for n in names if n.endswith(".parquet"))
    return found


def test_merge_rewrites_only_touched_buckets(spark, zones):
    name = zones.production_table("keyed")
    base = spark.createDataFrame([(str(i), i) for i in range(40)] + [(None, -1)], "k string, v long")
    incremental.write_keyed_table(base, name, "k", buckets=8)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
    root = location.replace("file:", "")
    before = _files(root)
    updates = spark.createDataFrame([("3", 300), (None, -100), ("new", 1)], "k string, v long")
    touched = {r[0] for r in updates.select(incremental.key_bucket("k", 8)).collect()}
    incremental.merge_by_key(updates, name, "k", buckets=8)
    after = _files(root)
    for bucket, files in before.items():
        if int(bucket.split("=")[1]) not in touched:
            assert after[bucket] == files, bucket
    expected = {str(i): i for i in range(40)} | {"3": 300, None: -100, "new": 1}
    got = {r.k: r.v for r in incremental.read_keyed_table(spark, name).collect()}
    assert got == expected
    incremental.merge_by_key(updates, name, "k", buckets=8)
    assert {r.k: r.v for r in incremental.read_keyed_table(spark, name).collect()} == expected


def test_a_late_batch_does_not_replace_newer_rows(spark, zones):
    empty = spark.createDataFrame([], SUBSCRIPTIONS.schema)
    incremental.write_keyed_table(empty, zones.production_table(SUBSCRIPTIONS.name), SUBSCRIPTIONS.key, buckets=4)

    def merge(day, **status):
        # Made-up export lines.
        lines = [("Subscription", f'{{"Subscription_ID": "{k}", "status": "{v}"}}') for k, v in status.items()]
        at = datetime(2024, 9, day, tzinfo=timezone.utc)
        batch = spark.createDataFrame(lines, "collection string, line string")
        rows = incremental.upsert_entity(spark, zones, batch, SUBSCRIPTIONS, at, buckets=4).collect()
        return {r.subscription_id: r.status for r in rows}

    assert merge(20, a="cancelled", b="active") == {"a": "cancelled", "b": "active"}
    assert merge(10, a="active", c="active") == {"a": "cancelled", "b": "active", "c": "active"}
    assert merge(25, b="terminated") == {"a": "cancelled", "b": "terminated", "c": "active"}


def test_drift_append_adds_columns_and_rejects_conflicts(spark, zones):
    table = zones.raw_table("companies")
    t = datetime(2024, 9, 1, tzinfo=timezone.utc)
    replace_table(spark.createDataFrame([("c0", "Old", t)], "company_id string, company_name string, extraction_date timestamp"), table)
    # Made-up documents for the test.
    lines = spark.createDataFrame(
        [("Company", '{"Company_ID": "c1", "c": "New", "tier": 2}'),
         ("Company", '{"Company_ID": "c2", "c": 5}'),
         ("Company", '{"Company_ID": "c3", "meta": {"rev": 1}}'),
         ("Company", '{"Company_ID": "c4", "company_name": "Long"}'),
         ("Company", '{"Company_ID": "c5", "company_name": "Long", "c": "Short"}'),
         ("Company", "{")],
        "collection string, line string",
    )
    rejects = zones.raw_table("rejects")
    at = datetime(2024, 9, 29, 2, tzinfo=timezone.utc)
    summary = {r.column_name: (r.data_type, r.change) for r in incremental.append_drifting_documents(
        spark, lines, COMPANIES, table, rejects, at).collect()}
    incremental.append_drifting_documents(spark, lines, COMPANIES, table, rejects, at)
    assert summary["tier"] == ("bigint", "added")
    assert summary["meta"] == ("struct<rev:bigint>", "added")
    rows = {r.company_id: r for r in spark.table(table).collect()}
    assert set(rows) == {"c0", "c1", "c3", "c4", "c5"} and spark.table(table).count() == 5
    assert rows["c4"].company_name == rows["c5"].company_name == "Long"
    assert sorted(r.reason for r in spark.table(rejects).collect()) == ["malformed", "wrong_type"]
    assert rows["c1"].company_name == "New" and rows["c1"].tier == 2 and rows["c0"].tier is None


def test_run_together_raises_after_all_steps(spark):
    done = []

    def ok():
        done.append(1)

    def broken():
        raise ValueError("broken step")

    with pytest.raises(ValueError):
        run_together([ok, broken, ok])
    assert len(done) == 2


def test_command_line_lists_every_job():
    names = job_names()
    assert "weekly_churn" in names and "full_refresh_run" in names and len(names) >= 85


def test_payments_are_merged_from_their_own_history_alone(spark, tmp_path):
    from helpers import frame, ts
    from ledgerline import jobs
    from ledgerline.schemas import SUBSCRIPTION_PAYMENTS

    rows = [{"subscription_payments_id": p, "status": "pending", "extraction_date": ts("2024-09-01 02:00:00")} for p in "ab"]
    frame(spark, SUBSCRIPTION_PAYMENTS, rows).write.parquet(f"{tmp_path}/raw_subscription_payments.parquet")
    # Made-up export lines for the test.
    lines = [("Subscription_Payments", '{"Subscription_Payments_ID": "b", "status": "success"}'), ("User", "{bad")]
    spark.createDataFrame(lines, "collection string, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    got = jobs.upsert_payments_incremental(spark, str(tmp_path)).collect()
    assert {r.subscription_payments_id: r.status for r in got} == {"a": "pending", "b": "success"}
