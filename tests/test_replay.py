"""Mending rejected export lines: which lines are mended, what they load, stops and repeats. All lines are made up."""

import json

import pytest

from helpers import plain, ts
from ledgerline.plans import flows, replay
from ledgerline.sources.tables import replace_table

STAMP = ts("2024-09-29 02:00:00")


def invoice(quantity="2", price=1.5):
    return {"Invoice_ID": "i", "ui": "c", "it": [{"name": "a", "quantity": quantity, "price": price}, None], "pm": []}


def payment(amount):
    return {"Subscription_Payments_ID": "p" + str(amount), "amount": amount}


MENDED = {
    "User": [[{"User_ID": "a"}, {"User_ID": "b", "email": "7"}]],
    "Subscription_Payments": [payment("12.50"), payment("-1e2"), [payment("3"), payment(4)]],
    "Invoice": [invoice(), [invoice("3", "0.5")]],
}
LEFT = {
    "User": [[], [{"User_ID": "a"}, 1], [[{"User_ID": "a"}]], [{"User_ID": 7}], "User", {"User_ID": 7}],
    "Subscription_Payments": [payment(x) for x in ("12,50", " 12", "12\n", "None", "", "012", "+1", "NaN")] + [[payment("1"), payment("x")]],
    "Invoice": [invoice("2.5"), invoice("99999999999999999999"), invoice(price="")],
    "Other": [[{"User_ID": "a"}]],
}


def written(lines):
    return [(name, json.dumps(x)) for name, found in lines.items() for x in found]


def state(spark, zones):
    tables = ("users", "subscription_payments", "invoices", "companies", "subscriptions", "rejects")
    return {t: sorted(map(str, plain(spark.table(zones.raw_table(t)).collect()))) for t in tables}


@pytest.fixture()
def lines(spark):
    broken = [("User", '[{"User_ID": "a"}] x'), ("User", '{"User_ID'), ("User", None), (None, "{}")]
    again = written(MENDED)[:1]
    return spark.createDataFrame(written(MENDED) + again + written(LEFT) + broken, "collection string, line string")


def test_lines_with_a_fault_of_form_are_loaded_once(spark, zones, lines):
    flows.ingest_collections(spark, lines, zones, STAMP)
    got = {r.collection: tuple(r)[1:] for r in replay.replay_rejected_lines(spark, zones).collect()}
    assert got == {
        "User": (11, 2, 4, 9),
        "Subscription_Payments": (12, 3, 4, 9),
        "Invoice": (5, 2, 2, 3),
        "Other": (1, 0, 0, 1),
        None: (1, 0, 0, 1),
    }
    payments = spark.table(zones.raw_table("subscription_payments"))
    assert sorted(r.amount for r in payments.collect()) == [-100.0, 3.0, 4.0, 12.5]
    assert {r.extraction_date for r in payments.collect()} == {STAMP.replace(tzinfo=None)}
    items = [i for r in spark.table(zones.raw_table("invoices")).collect() for i in r.list_of_items if i]
    assert sorted((i.quantity, i.price) for i in items) == [(2, 1.5), (3, 0.5)]
    left = {(r.stage, r.record) for r in spark.table(zones.raw_table("rejects")).collect()}
    assert left == {tuple(r) for r in lines.collect()} - set(written(MENDED))

    before = state(spark, zones)
    assert all(r.mended == 0 for r in replay.replay_rejected_lines(spark, zones).collect())
    assert state(spark, zones) == before
    flows.ingest_collections(spark, lines, zones, STAMP)
    replay.replay_rejected_lines(spark, zones)
    assert state(spark, zones) == before


def test_a_stopped_replay_goes_on(spark, zones, lines, monkeypatch):
    flows.ingest_collections(spark, lines, zones, STAMP)

    def stop(df, table):
        raise RuntimeError("stopped")

    monkeypatch.setattr(replay, "replace_table", stop)
    with pytest.raises(RuntimeError):
        replay.replay_rejected_lines(spark, zones)
    monkeypatch.undo()
    users = zones.raw_table("users")
    replace_table(spark.table(users).limit(1), users)
    replay.replay_rejected_lines(spark, zones)
    assert sorted(r.user_id for r in spark.table(users).collect()) == ["a", "a", "b", "b"]
    assert spark.table(zones.raw_table("subscription_payments")).count() == 4
    assert spark.table(zones.raw_table("rejects")).count() == 23
