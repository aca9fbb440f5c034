"""Jobs that remove stored history: what is left in every zone, repeats, and stops half-way."""

from datetime import date

import pytest

from helpers import frame, ts
from ledgerline.plans import flows, retention
from ledgerline.schemas import COMPANIES, ENTITIES, INVOICES, SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS, USERS
from ledgerline.sources.tables import replace_table

OLD, NEW = ts("2024-09-01 02:00:00"), ts("2024-09-08 02:00:00")


@pytest.fixture()
def filled(spark, zones):
    """A made-up history in which the user "gone" was deleted before the last snapshot."""
    rows = {
        USERS: [{"user_id": "gone", "extraction_date": OLD}, {"user_id": "here", "extraction_date": OLD}, {"user_id": "here", "extraction_date": NEW}, {}],
        COMPANIES: [{"company_id": f"c-{u}", "owner": u, "extraction_date": d} for u in ("gone", "here") for d in (OLD, NEW)],
        SUBSCRIPTIONS: [{"subscription_id": f"s-{u}", "company_id": f"c-{u}", "status": "active", "start_date": OLD, "extraction_date": NEW} for u in ("gone", "here")],
        SUBSCRIPTION_PAYMENTS: [{"subscription_payments_id": f"p-{u}", "subscription_id": f"s-{u}", "extraction_date": OLD} for u in ("gone", "here")],
        INVOICES: [
            {"invoice_id": f"i-{u}", "company_id": f"c-{u}", "list_of_items": [("a", 1, 1.0)], "list_of_payments": [(1.0, OLD)], "extraction_date": d}
            for u in ("gone", "here")
            for d in (OLD, NEW)
        ],
    }
    for ent in ENTITIES:
        replace_table(frame(spark, ent, rows[ent]), zones.raw_table(ent.name))
    flows.refresh_staging(spark, zones)
    flows.refresh_production(spark, zones, items=True)
    flows.refresh_churn_report(spark, zones)
    return zones


def everything(spark, zones):
    """All stored rows of all zones as text."""
    found = ""
    for db in (zones.raw, zones.staging, zones.production):
        for t in spark.sql(f"SHOW TABLES IN `{db}`").collect():
            found += f"{t.tableName} {sorted(map(str, spark.table(f'`{db}`.`{t.tableName}`').collect()))}\n"
    return found


PURGED = {
    "users": (1, 1, 3),
    "companies": (1, 2, 2),
    "subscriptions": (1, 1, 1),
    "subscription_payments": (1, 1, 1),
    "invoices": (1, 2, 2),
}


@pytest.mark.parametrize("stop", [None, 1, 4, 9])
def test_purge_leaves_nothing_of_the_account(spark, filled, monkeypatch, stop):
    if stop:
        plain, done = retention._without, []

        def breaking(*args):
            done.append(args)
            if len(done) > stop:
                raise RuntimeError("stopped")
            plain(*args)

        monkeypatch.setattr(retention, "_without", breaking)
        with pytest.raises(RuntimeError):
            retention.purge_deleted_accounts(spark, filled)
        monkeypatch.undo()
    got = {r.table_name: tuple(r)[1:] for r in retention.purge_deleted_accounts(spark, filled).collect()}
    assert got == PURGED
    left = everything(spark, filled)
    assert "gone" not in left and "i-here" in left and "purge" not in left and "__" not in left
    again = retention.purge_deleted_accounts(spark, filled).collect()
    assert all(r.purged_rows == r.purged_records == 0 for r in again)


def test_withdrawn_batch_is_gone_everywhere_and_a_repeat_removes_nothing(spark, filled):
    got = {r.table_name: tuple(r)[1:] for r in retention.withdraw_batch(spark, filled, date(2024, 9, 8)).collect()}
    assert got["users"] == (1, 3, 0, 0) and got["subscriptions"] == (2, 0, 2, 0)
    assert "2024, 9, 8" not in everything(spark, filled)
    assert all(r.removed_rows == 0 for r in retention.withdraw_batch(spark, filled, date(2024, 9, 8)).collect())


def test_compacting_twice_is_the_same_as_once(spark, zones):
    day = "2024-09-0{} 02:00:00".format
    emails = ["a", "a", "a", "b", "b", "a", "a"]
    rows = [{"user_id": "u", "email": e, "extraction_date": ts(day(i + 1))} for i, e in enumerate(emails)]
    rows += [rows[0], {"email": "x"}, {"email": "x"}, {"email": "x", "extraction_date": OLD}, {"email": "x", "extraction_date": NEW}]
    for ent in ENTITIES:
        replace_table(frame(spark, ent, rows if ent is USERS else []), zones.raw_table(ent.name))
    for before in (12, 6):
        counts = {r.table_name: tuple(r)[1:] for r in retention.compact_raw_history(spark, zones).collect()}
        assert counts["users"] == (before, 6) and counts["invoices"] == (0, 0)
    kept = spark.table(zones.raw_table("users")).where("user_id = 'u'").orderBy("extraction_date").collect()
    assert [(r.extraction_date.day, r.email) for r in kept] == [(1, "a"), (4, "b"), (6, "a"), (7, "a")]
