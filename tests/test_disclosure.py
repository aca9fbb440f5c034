"""Data access requests: what is handed over for an account, with all its versions."""

from helpers import frame, ts
from ledgerline.plans import disclosure
from ledgerline.schemas import COMPANIES, ENTITIES, INVOICES, SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS, USERS
from ledgerline.sources.tables import replace_table

OLD, NEW = ts("2024-09-01 02:00:00"), ts("2024-09-08 02:00:00")


def test_all_versions_go_to_the_current_owner(spark, zones):
    rows = {
        USERS: [{"user_id": u, "extraction_date": OLD} for u in ("a", "a", "b")] + [{"email": "nobody"}],
        # Company x was a's and is b's now; y has an owner who isn't known.
        COMPANIES: [{"company_id": "x", "owner": "a", "extraction_date": OLD}, {"company_id": "x", "owner": "b", "extraction_date": NEW}, {"company_id": "y", "owner": "c"}, {"owner": "a"}],
        SUBSCRIPTIONS: [{"subscription_id": "s", "company_id": "x"}, {"subscription_id": "t", "company_id": "y"}],
        SUBSCRIPTION_PAYMENTS: [{"subscription_payments_id": "p", "subscription_id": s, "extraction_date": d} for s, d in (("t", OLD), ("s", NEW))],
        INVOICES: [{"invoice_id": "i", "company_id": "x", "list_of_items": items} for items in ([("a", 1, 1.0)], [("a", 1, 1.0)], None)],
    }
    for ent in ENTITIES:
        replace_table(frame(spark, ent, rows[ent]), zones.raw_table(ent.name))
    for _ in range(2):
        got = {tuple(r) for r in disclosure.account_data_export(spark, zones).collect()}
        assert got == {
            ("a", "users", "a", 1),
            ("b", "users", "b", 1),
            ("b", "companies", "x", 2),
            ("b", "subscriptions", "s", 1),
            ("b", "subscription_payments", "p", 2),
            ("b", "invoices", "i", 2),
        }
    companies = spark.table(disclosure.export_table(zones, COMPANIES))
    assert companies.columns == [*COMPANIES.columns, disclosure.ACCOUNT]
    assert {(r.owner, r.account_id) for r in companies.collect()} == {("a", "b"), ("b", "b")}


def test_current_owners_are_found_without_the_lists_of_invoices(spark):
    rows = [
        {"invoice_id": "i", "company_id": c, "list_of_items": items, "extraction_date": d}
        for c, items, d in (("x", None, NEW), ("y", None, NEW), ("x", [("z", 9, 9.0)], NEW), ("z", None, OLD), ("z", None, None))
    ]
    raw = frame(spark, INVOICES, [*rows, {"invoice_id": None, "company_id": "x"}, {"invoice_id": "j", "extraction_date": OLD}])
    found = disclosure.current_references(raw, INVOICES, "company_id")
    assert {tuple(r) for r in found.collect()} == {("i", "y"), ("j", None)}
    plan = found._jdf.queryExecution().optimizedPlan()
    aggregate = next(line for line in plan.toString().splitlines() if "Aggregate" in line)
    assert "company_id" in aggregate and "list_of_items" not in aggregate
