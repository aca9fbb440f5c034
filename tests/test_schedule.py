"""Scheduled runs on standing tables: stopped anywhere and started again, the tables are the same."""

from datetime import datetime, timezone

import pytest

from ledgerline.plans import flows, schedule
from ledgerline.schemas import ENTITIES
from ledgerline.sources.documents import infer_nested_schema
from ledgerline.sources.tables import ensure_table


@pytest.mark.parametrize("stop", [None, "refresh_staging", "refresh_production", "refresh_churn_report"])
def test_restarted_runs_give_the_same_counts(spark, zones, tmp_path, monkeypatch, stop):
    # Made-up export files, one for each collection.
    (tmp_path / "users").write_text('{"User_ID": "u"}\n\n{"User_ID": 5}\n')
    (tmp_path / "invoices").write_text('{"Invoice_ID": "i", "it": [{"name": "a"}, {"name": "b"}], "pm": null}\n')
    sources = {"User": str(tmp_path / "users"), "Invoice": str(tmp_path / "invoices")}
    for ent in ENTITIES:
        ensure_table(spark, zones.raw_table(ent.name), ent.schema)
    at = datetime(2024, 9, 29, tzinfo=timezone.utc)
    schedule.scheduled_run(spark, zones, "first", sources, at)
    if stop:
        plain = getattr(flows, stop)

        def breaking(*args, **kwargs):
            plain(*args, **kwargs)
            raise RuntimeError("stopped")

        monkeypatch.setattr(flows, stop, breaking)
        with pytest.raises(RuntimeError):
            schedule.scheduled_run(spark, zones, "second")
        monkeypatch.undo()
    for _ in range(2):
        second = {(r.zone, r.table_name): r.row_count for r in schedule.scheduled_run(spark, zones, "second").collect()}
    assert len(second) == 18 and second["raw", "users"] == second["production", "users"] == 1
    assert second["staging", "invoice_items"] == 4 and second["production", "churn_report"] == 0
    first = {(r.zone, r.table_name): r.row_count for r in schedule.scheduled_run(spark, zones, "first").collect()}
    assert first["staging", "invoice_items"] == 2
    assert spark.table(zones.raw_table("rejects")).count() == 2


def test_nested_types_cover_all_values(spark):
    lines = [
        '{"a": 1, "l": [], "o": {"z": [{"k": 1}, {"k": 2.5, "[]": true}], "b": null}, "m": [1, "x"], "e": {}}',
        '{"a": 2.5, "l": null, "o": {"z": [], "c": [[1], [null, 2]]}, "m": [2], "T": "2024-01-01T00:00:00Z", "s": {"x": 1}}',
        '{"a": null, "s": "text", "n": null}',
        "[1]",
        "{",
    ]
    got = infer_nested_schema(spark.createDataFrame([("C", x) for x in lines], "collection string, line string")).collect()
    assert {r.field: r.data_type for r in got} == {
        "a": "double",
        "l": "array<string>",
        "o": "struct<b:string,c:array<array<bigint>>,z:array<struct<[]:boolean,k:double>>>",
        "m": "array<string>",
        "e": "struct<>",
        "T": "timestamp",
        "s": "string",
        "n": "string",
    }
    assert infer_nested_schema(spark.createDataFrame([], "collection string, line string")).count() == 0
