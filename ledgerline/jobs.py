"""Named jobs over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``raw_<entity>.parquet``) and the export (``export_lines.parquet``), and
returns the job's result as a DataFrame. Jobs whose purpose is to store a
table write it into a fresh set of zone databases under the session's shared
folder and return the stored table as read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import default_empty_array
from ledgerline.operators import rank_versions as rank_versions_op
from ledgerline.plans import (
    accounts,
    approximate,
    churn,
    disclosure,
    flows,
    history,
    incremental,
    invoicing,
    models,
    production,
    quality,
    replay,
    retention,
    revenue,
    staging,
)
from ledgerline.schemas import (
    COMPANIES,
    ENTITIES,
    INVOICE_ITEMS_SCHEMA,
    INVOICE_PAYMENTS_SCHEMA,
    INVOICES,
    ITEMS_SCHEMA,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    Entity,
)
from ledgerline.session import prepare_session, shared_dir
from ledgerline.sources import documents
from ledgerline.sources.raw import read_export_lines, read_raw
from ledgerline.sources.tables import (
    Zones,
    ensure_table,
    insert_columns,
    reload_table,
    replace_table,
)
from ledgerline.streaming import streams


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_raw(spark, source_dir, name)


def _run_folder(spark: SparkSession) -> tuple[str, str]:
    run = uuid.uuid4().hex[:10]
    return f"{shared_dir(spark)}/ledgerline-runs/{run}", run


def new_zones(spark: SparkSession) -> Zones:
    """Zone databases for one run, under the session's shared folder."""
    root, run = _run_folder(spark)
    return Zones.create(spark, root, f"ll_{run}")


# Current state of each entity, shared by the reports.


def current_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production users: newest version per user."""
    return production.publish_users(staging.stage_users(_raw(spark, source_dir, USERS.name)))


def current_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production companies: newest version per company."""
    return production.publish_companies(
        staging.stage_companies(_raw(spark, source_dir, COMPANIES.name))
    )


def current_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production subscriptions: latest version, validated, dates as UTC days."""
    return production.publish_subscriptions(
        staging.stage_subscriptions(_raw(spark, source_dir, SUBSCRIPTIONS.name))
    )


def current_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production subscription payments: latest version, status validated."""
    return production.publish_subscription_payments(
        staging.stage_subscription_payments(_raw(spark, source_dir, SUBSCRIPTION_PAYMENTS.name))
    )


def current_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production invoices: newest version per invoice, lists intact."""
    return production.publish_invoices(
        staging.stage_invoices(_raw(spark, source_dir, INVOICES.name))
    )


# Staging and production tables. Each job builds its table from the raw
# history (attached in place, read-only) and stores it in fresh zone
# databases with the table's storage step, then returns the stored table.


def _staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Newest version per key of one entity, computed without storing it."""
    ent = {e.name: e for e in ENTITIES}[name]
    return staging.stage_entity(_raw(spark, source_dir, name), ent)


def _replaced(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    replace_table(df, table)
    return spark.table(table)


def _stage_and_store(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    zones = _attached(spark, source_dir)
    raw = spark.table(zones.raw_table(name))
    ent = {e.name: e for e in ENTITIES}[name]
    return _replaced(spark, staging.stage_entity(raw, ent), zones.staging_table(name))


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging users: the newest appended version of each user, stored by
    replacing the staging table whole."""
    return _stage_and_store(spark, source_dir, USERS.name)


def stage_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging companies: the newest appended version of each company, stored
    by replacing the staging table whole."""
    return _stage_and_store(spark, source_dir, COMPANIES.name)


def stage_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging subscriptions: newest version per key, categories as stored;
    the staging table is replaced whole."""
    return _stage_and_store(spark, source_dir, SUBSCRIPTIONS.name)


def stage_subscription_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging payments: newest version per key, status and period text as
    stored; the staging table is replaced whole."""
    return _stage_and_store(spark, source_dir, SUBSCRIPTION_PAYMENTS.name)


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging invoices: newest version per key with item and payment lists
    intact; the table is created if absent and reloaded keeping its schema."""
    zones = _attached(spark, source_dir)
    table = zones.staging_table(INVOICES.name)
    ensure_table(spark, table, INVOICES.schema)
    reload_table(staging.stage_invoices(spark.table(zones.raw_table(INVOICES.name))), table)
    return spark.table(table)


def _append_child(spark: SparkSession, source_dir: str, name: str, schema, build) -> DataFrame:
    zones = _attached(spark, source_dir)
    table = zones.staging_table(name)
    ensure_table(spark, table, schema)
    insert_columns(build(spark.table(zones.raw_table(INVOICES.name))), table, schema.fieldNames())
    return spark.table(table)


def stage_invoice_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows of every appended invoice version, appended into the listed
    columns of the child table (created if absent); one run into an empty
    table."""
    return _append_child(spark, source_dir, "invoice_items", INVOICE_ITEMS_SCHEMA, staging.stage_invoice_items)


def stage_invoice_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows of every appended invoice version, dates as UTC days,
    appended into the child table (created if absent)."""
    return _append_child(
        spark, source_dir, "invoice_payments", INVOICE_PAYMENTS_SCHEMA, staging.stage_invoice_payments
    )


def stage_invoice_items_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows of the current version of each invoice only; the child table
    is replaced whole."""
    zones = _attached(spark, source_dir)
    rows = staging.stage_invoice_items_latest(spark.table(zones.raw_table(INVOICES.name)))
    return _replaced(spark, rows, zones.staging_table("invoice_items"))


def stage_invoice_payments_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows of the current version of each invoice, dates as UTC days;
    the child table is replaced whole."""
    zones = _attached(spark, source_dir)
    rows = staging.stage_invoice_payments_latest(spark.table(zones.raw_table(INVOICES.name)))
    return _replaced(spark, rows, zones.staging_table("invoice_payments"))


# Production.


def _publish_and_store(spark: SparkSession, source_dir: str, name: str, publish) -> DataFrame:
    zones = _attached(spark, source_dir)
    ent = {e.name: e for e in ENTITIES}[name]
    replace_table(staging.stage_entity(spark.table(zones.raw_table(name)), ent), zones.staging_table(name))
    current = publish(spark.table(zones.staging_table(name)))
    return _replaced(spark, current, zones.production_table(name))


def publish_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production users: raw through staging, one current row per user; the
    production table is replaced whole."""
    return _publish_and_store(spark, source_dir, USERS.name, production.publish_users)


def publish_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production companies: one current row per company; replaced whole."""
    return _publish_and_store(spark, source_dir, COMPANIES.name, production.publish_companies)


def publish_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production subscriptions: current version, categories validated, start
    and end as UTC dates; replaced whole."""
    return _publish_and_store(spark, source_dir, SUBSCRIPTIONS.name, production.publish_subscriptions)


def publish_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production invoices: one current row per invoice with nested lists;
    replaced whole."""
    return _publish_and_store(spark, source_dir, INVOICES.name, production.publish_invoices)


def publish_subscription_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production payments: current version with status validated; replaced
    whole."""
    return _publish_and_store(
        spark, source_dir, SUBSCRIPTION_PAYMENTS.name, production.publish_subscription_payments
    )


def publish_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production items: one row per line item of each current invoice with a
    positional id; the table is created if absent and its rows replaced."""
    zones = _attached(spark, source_dir)
    table = zones.production_table("items")
    ensure_table(spark, table, ITEMS_SCHEMA)
    current = staging.stage_invoices(spark.table(zones.raw_table(INVOICES.name)))
    reload_table(production.publish_items(current), table)
    return spark.table(table)


def derive_payment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments with start and end dates parsed from the period text;
    bad text gives NULL dates, never an error."""
    return production.derive_payment_periods(current_payments(spark, source_dir))


def publish_payment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments with parsed periods, without status, replacing
    production payments in place (written in full before the swap)."""
    return refresh_billing_periods(spark, source_dir)


# Reports.


def weekly_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status counts by calendar year and Sunday week of the start date."""
    return churn.weekly_churn(current_subscriptions(spark, source_dir))


def churn_by_end_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled and terminated subscriptions by the Sunday week they ended."""
    return churn.churn_by_end_week(current_subscriptions(spark, source_dir))


def weekly_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each weekly start cohort now cancelled or terminated."""
    return churn.weekly_churn_rate(current_subscriptions(spark, source_dir))


def cohort_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly start cohort: started, and how many are now in each status."""
    return churn.cohort_retention_monthly(current_subscriptions(spark, source_dir))


# Audits of the raw history.


def _all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e.name: _raw(spark, source_dir, e.name) for e in ENTITIES}


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies left in each raw table by retried appends."""
    return quality.duplicate_raw_rows(_all_raw(spark, source_dir))


def extraction_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load audit: rows, distinct keys and NULL keys per raw table and UTC day."""
    return quality.extraction_batches(_all_raw(spark, source_dir))


def latest_stamp_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose newest stamp is shared by differing rows (an ambiguous latest row)."""
    return quality.latest_stamp_ties(_all_raw(spark, source_dir))


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that arrived without their record key, per table."""
    return quality.null_key_rows(_all_raw(spark, source_dir))


def source_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys the newest snapshot day of their table no longer holds."""
    return history.source_deletions(_all_raw(spark, source_dir))


# Audits of the current state.


def category_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored category values that validation discards, with their counts."""
    return quality.category_quality_report(
        {
            "subscriptions": _staged(spark, source_dir, SUBSCRIPTIONS.name),
            "subscription_payments": _staged(spark, source_dir, SUBSCRIPTION_PAYMENTS.name),
        }
    )


def period_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments whose period text lacks a valid start or end date."""
    return quality.period_parse_failures(current_payments(spark, source_dir))


def tax_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments whose amount is not tax plus the net amount."""
    return quality.tax_consistency_check(current_payments(spark, source_dir))


def orphan_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current subscriptions pointing at a company never seen in the history."""
    return quality.orphans(
        _staged(spark, source_dir, SUBSCRIPTIONS.name),
        "subscription_id",
        "company_id",
        _raw(spark, source_dir, COMPANIES.name),
        "company_id",
    )


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments pointing at a subscription never seen in the history."""
    return quality.orphans(
        _staged(spark, source_dir, SUBSCRIPTION_PAYMENTS.name),
        "subscription_payments_id",
        "subscription_id",
        _raw(spark, source_dir, SUBSCRIPTIONS.name),
        "subscription_id",
    )


def orphan_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices issued by a company never seen in the history."""
    return quality.orphans(
        _staged(spark, source_dir, INVOICES.name),
        "invoice_id",
        "company_id",
        _raw(spark, source_dir, COMPANIES.name),
        "company_id",
    )


def company_owner_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current companies whose owner's default company is another company."""
    return quality.company_owner_mismatch(
        current_companies(spark, source_dir), current_users(spark, source_dir)
    )


def duplicate_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses shared by several current users once case, spaces and Unicode form are ignored."""
    return quality.duplicate_user_emails(current_users(spark, source_dir))


def invoice_item_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items of current invoices with missing or impossible quantity or price."""
    return quality.invoice_item_anomalies(current_invoices(spark, source_dir))


# Invoices.


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current invoice: item count and total, payments, amount paid, balance."""
    return invoicing.invoice_totals(current_invoices(spark, source_dir))


def outstanding_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: current invoices not fully paid and the amount due."""
    return invoicing.outstanding_by_company(current_invoices(spark, source_dir))


def company_monthly_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money collected on invoices per company and UTC month of payment."""
    return invoicing.company_monthly_collections(current_invoices(spark, source_dir))


def top_items_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 item names with the highest billed value on current invoices."""
    return invoicing.top_items_by_revenue(current_invoices(spark, source_dir))


def top_companies_by_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 companies issuing the most current invoices, with their share."""
    return invoicing.top_companies_by_invoices(current_invoices(spark, source_dir))


# Revenue and renewals.


def monthly_subscription_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, tax and count of successful payments per UTC month."""
    return revenue.monthly_subscription_revenue(current_payments(spark, source_dir))


def revenue_by_plan_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful revenue per month, plan and billing cycle."""
    return revenue.revenue_by_plan_month(
        current_payments(spark, source_dir), current_subscriptions(spark, source_dir)
    )


def payment_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment counts by validated status and the success rate."""
    return revenue.payment_status_monthly(current_payments(spark, source_dir))


def subscription_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscription: successful payments, amount collected, first and last."""
    return revenue.subscription_lifetime_value(current_payments(spark, source_dir))


def company_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: subscription revenue collected over its current subscriptions."""
    return revenue.company_lifetime_value(
        current_payments(spark, source_dir), current_subscriptions(spark, source_dir)
    )


def active_subscriptions_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions per company country and plan."""
    return revenue.active_subscriptions_by_country(
        current_subscriptions(spark, source_dir), current_companies(spark, source_dir)
    )


def company_subscription_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: current subscriptions by validated status and plan."""
    return revenue.company_subscription_summary(current_subscriptions(spark, source_dir))


RENEWAL_AS_OF = datetime(2024, 9, 22, tzinfo=timezone.utc)


def overdue_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions overdue at the last snapshot day, 2024-09-22 UTC."""
    return revenue.overdue_renewals(
        current_subscriptions(spark, source_dir), current_payments(spark, source_dir), RENEWAL_AS_OF
    )


def dunning_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of failed payments followed by a success within 30 days, per month."""
    return revenue.dunning_recovery(current_payments(spark, source_dir))


def monthly_recurring_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recurring revenue per month, plan and billing cycle, up to the last snapshot's month."""
    prices = spark.read.parquet(f"{source_dir.rstrip('/')}/subscription_prices.parquet")
    return revenue.monthly_recurring_revenue(current_subscriptions(spark, source_dir), prices, RENEWAL_AS_OF.date().replace(day=1))


def invoice_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open invoice balances per company by days overdue at the last snapshot day, 2024-09-22."""
    terms = spark.read.parquet(f"{source_dir.rstrip('/')}/invoice_terms.parquet")
    return invoicing.invoice_aging(current_invoices(spark, source_dir), terms, RENEWAL_AS_OF.date())


def company_account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every company's invoices and payments received, by date, with a running balance."""
    terms = spark.read.parquet(f"{source_dir.rstrip('/')}/invoice_terms.parquet")
    return invoicing.company_account_statement(current_invoices(spark, source_dir), terms)


def recognized_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription revenue per month: billed, and earned over the days paid for."""
    return revenue.recognized_revenue_monthly(current_payments(spark, source_dir))


def recurring_revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed recurring revenue from month to month, up to the last snapshot's month."""
    prices = spark.read.parquet(f"{source_dir.rstrip('/')}/subscription_prices.parquet")
    return revenue.recurring_revenue_movements(current_subscriptions(spark, source_dir), prices, RENEWAL_AS_OF.date().replace(day=1))


def charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful payments of each subscription against the prices agreed for it: lost revenue and refunds owed."""
    prices = spark.read.parquet(f"{source_dir.rstrip('/')}/subscription_prices.parquet")
    return revenue.charge_reconciliation(current_payments(spark, source_dir), prices)


def payment_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments far from their subscription's median amount."""
    return revenue.payment_amount_outliers(current_payments(spark, source_dir))


def billing_period_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps and overlaps between consecutive billed periods of each subscription."""
    return revenue.billing_period_gaps(current_payments(spark, source_dir))


def failed_payment_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscription: failures, decided payments and the longest failure run."""
    return revenue.failed_payment_streaks(current_payments(spark, source_dir))


# History.


def subscription_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription versions that differ from the version before them."""
    return history.subscription_change_log(_raw(spark, source_dir, SUBSCRIPTIONS.name))


def subscription_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each subscription's distinct consecutive states."""
    return history.subscription_history_scd2(_raw(spark, source_dir, SUBSCRIPTIONS.name))


def status_transitions_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly counts of observed subscription status changes (churn events)."""
    return history.status_transitions_weekly(_raw(spark, source_dir, SUBSCRIPTIONS.name))


def snapshot_diff_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions added, removed or changed between the two latest snapshot days."""
    return history.snapshot_diff_subscriptions(_raw(spark, source_dir, SUBSCRIPTIONS.name))


def rank_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every appended subscription version with its rank, newest first."""
    raw = _raw(spark, source_dir, SUBSCRIPTIONS.name)
    return rank_versions_op(raw, SUBSCRIPTIONS.key, tie_break=SUBSCRIPTIONS.version_columns)


def default_empty_item_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoices with a missing item list turned into an empty one."""
    return default_empty_array(_raw(spark, source_dir, INVOICES.name), "list_of_items")


# Exported documents.


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_export_lines(spark, source_dir)


def read_collection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable Subscription documents of the export under long names."""
    return documents.read_collection(_lines(spark, source_dir), SUBSCRIPTIONS)


def quarantine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines that cannot be read as their collection's records."""
    return documents.rejected_documents(documents.parse_export(_lines(spark, source_dir)))


def infer_collection_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each collection's top-level fields and their widened types in the export."""
    return documents.infer_collection_schema(_lines(spark, source_dir))


def infer_nested_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full type of every top-level field in the export, nested lists and objects included."""
    return documents.infer_nested_schema(_lines(spark, source_dir))


# Jobs that write zone tables. Each works in fresh zone databases; read-only
# history is attached in place, and jobs that append to it work on a copy.

BATCH_STAMP = datetime(2024, 9, 29, 2, 0, 0, tzinfo=timezone.utc)


def _attached(spark: SparkSession, source_dir: str) -> Zones:
    prepare_session(spark)
    zones = new_zones(spark)
    flows.attach_raw_history(spark, zones, source_dir)
    return zones


def _seeded(spark: SparkSession, source_dir: str, entities: Sequence[Entity] = ENTITIES) -> Zones:
    prepare_session(spark)
    zones = new_zones(spark)
    flows.seed_raw_history(spark, zones, source_dir, entities)
    return zones


def ingest_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the export into empty raw tables; loaded and rejected counts."""
    prepare_session(spark)
    zones = new_zones(spark)
    return flows.ingest_collections(spark, _lines(spark, source_dir), zones, BATCH_STAMP)


def refresh_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seven staging tables from attached raw history; row counts per table."""
    return flows.refresh_staging(spark, _attached(spark, source_dir))


def refresh_staging_replace_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging with child tables from current invoices, replaced; row counts."""
    return flows.refresh_staging(spark, _attached(spark, source_dir), children="replace_latest")


def refresh_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging then production; row counts and values nulled by validation."""
    zones = _attached(spark, source_dir)
    flows.refresh_staging(spark, zones, children="replace_latest")
    return flows.refresh_production(spark, zones)


def refresh_production_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production refresh that also publishes items; row counts."""
    zones = _attached(spark, source_dir)
    flows.refresh_staging(spark, zones, children="replace_latest")
    return flows.refresh_production(spark, zones, items=True)


def refresh_billing_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite production payments in place with parsed periods; the stored table."""
    zones = _attached(spark, source_dir)
    flows.stage_and_publish(spark, zones, SUBSCRIPTION_PAYMENTS)
    return flows.refresh_billing_periods(spark, zones)


def refresh_churn_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and store the weekly churn report; the stored report."""
    zones = _attached(spark, source_dir)
    flows.stage_and_publish(spark, zones, SUBSCRIPTIONS)
    return flows.refresh_churn_report(spark, zones)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the export batch stamped 2024-09-29 02:00 UTC on top of the
    raw history, rebuild everything and return the churn report."""
    zones = _seeded(spark, source_dir)
    return flows.full_refresh_run(spark, zones, _lines(spark, source_dir), BATCH_STAMP)


def upsert_subscriptions_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build production subscriptions from the raw history, then merge the
    export's subscription documents stamped 2024-09-29 02:00 UTC."""
    zones = _seeded(spark, source_dir, [SUBSCRIPTIONS])
    current = production.publish_subscriptions(spark.table(zones.raw_table(SUBSCRIPTIONS.name)))
    incremental.write_keyed_table(current, zones.production_table(SUBSCRIPTIONS.name), SUBSCRIPTIONS.key)
    return incremental.upsert_subscriptions_incremental(
        spark, zones, _lines(spark, source_dir), BATCH_STAMP
    )


def upsert_payments_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build production payments from the raw history, then merge the
    export's payment documents stamped 2024-09-29 02:00 UTC."""
    zones = _seeded(spark, source_dir, [SUBSCRIPTION_PAYMENTS])
    current = production.publish_subscription_payments(
        spark.table(zones.raw_table(SUBSCRIPTION_PAYMENTS.name))
    )
    incremental.write_keyed_table(
        current, zones.production_table(SUBSCRIPTION_PAYMENTS.name), SUBSCRIPTION_PAYMENTS.key
    )
    return incremental.upsert_payments_incremental(
        spark, zones, _lines(spark, source_dir), BATCH_STAMP
    )


def schema_drift_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the export's company documents, undeclared fields included, to
    a copy of the raw company history; report each resulting column."""
    prepare_session(spark)
    zones = new_zones(spark)
    table = zones.raw_table(COMPANIES.name)
    replace_table(_raw(spark, source_dir, COMPANIES.name), table)
    return incremental.append_drifting_documents(
        spark, _lines(spark, source_dir), COMPANIES, table, zones.raw_table("rejects"), BATCH_STAMP
    )


def _refreshed(spark: SparkSession, source_dir: str) -> Zones:
    """All zones, built from a copy of the raw history."""
    zones = _seeded(spark, source_dir)
    flows.refresh_staging(spark, zones)
    flows.refresh_production(spark, zones)
    flows.refresh_churn_report(spark, zones)
    return zones


def purge_deleted_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase accounts deleted at the source from all zones; keys and rows removed per table."""
    return retention.purge_deleted_accounts(spark, _refreshed(spark, source_dir))


def withdraw_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the batch of 2024-09-22 out of all zones; what that removed, and brought back, per table."""
    return retention.withdraw_batch(spark, _seeded(spark, source_dir), RENEWAL_AS_OF.date())


def compact_raw_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reduce the raw history to versions that say something new; rows before and after per table."""
    return retention.compact_raw_history(spark, _seeded(spark, source_dir))


def account_data_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all that is known about each user's account for data access requests; the records it holds."""
    return disclosure.account_data_export(spark, _attached(spark, source_dir))


def replay_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the export, then mend and load rejected lines whose fault is only one of form; counts per collection."""
    lines, zones = _lines(spark, source_dir), new_zones(spark)
    flows.ingest_collections(spark, lines, zones, BATCH_STAMP)
    counts = replay.replay_rejected_lines(spark, zones)
    found = lines.select("collection").distinct()
    named = counts.withColumnRenamed("collection", "_name")
    joined = found.join(named, F.col("collection").eqNullSafe(F.col("_name")), "left").drop("_name")
    return joined.fillna(0, replay.COUNTS)


# Sketches and graphs.


def user_activation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each signup month went on to own a company, invoice, subscribe and pay."""
    current = (current_users, current_companies, current_invoices, current_subscriptions, current_payments)
    return accounts.user_activation_funnel(*(read(spark, source_dir) for read in current))


def approx_distinct_payers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct paying subscriptions per UTC month."""
    return approximate.approx_distinct_payers_monthly(current_payments(spark, source_dir))


def approx_invoice_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice item totals."""
    return approximate.approx_invoice_total_quantiles(current_invoices(spark, source_dir))


def approx_heavy_invoicing_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies issuing at least one percent of all raw invoice rows."""
    return approximate.approx_heavy_invoicing_companies(_raw(spark, source_dir, INVOICES.name))


def approx_distinct_items_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct item names each company bills."""
    return approximate.approx_distinct_items_per_company(current_invoices(spark, source_dir))


def account_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected clusters of users and companies linked by default company and ownership."""
    return accounts.account_clusters(current_users(spark, source_dir), current_companies(spark, source_dir))


# Streams. Each job streams the given table files with a fresh checkpoint,
# processes everything present (availableNow) and returns the sink's state.


def _raw_stream(spark: SparkSession, source_dir: str, ent) -> DataFrame:
    prepare_session(spark)
    stream = streams.read_table_stream(spark, source_dir, ent.raw_table)
    return stream.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ent.schema.fields])


def stream_latest_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each subscription maintained from a stream of raw rows."""
    stream = _raw_stream(spark, source_dir, SUBSCRIPTIONS)
    root, run = _run_folder(spark)
    zones = Zones.create(spark, root, f"ll_{run}")
    table = zones.production_table("current_subscriptions")
    streams.latest_versions_stream(stream, SUBSCRIPTIONS, table, f"{root}/checkpoints/latest").awaitTermination()
    return incremental.read_keyed_table(spark, table)


def stream_weekly_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly churn report kept current while subscription versions stream in."""
    stream = _raw_stream(spark, source_dir, SUBSCRIPTIONS)
    root, run = _run_folder(spark)
    zones = Zones.create(spark, root, f"ll_{run}")
    table = zones.production_table("weekly_churn_live")
    streams.weekly_churn_stream(stream, table, f"{root}/checkpoints/churn").awaitTermination()
    report = streams.read_report(spark, table)
    return report.select(
        "year", "week", *churn.CHURN_COUNTS.keys()
    ).orderBy(F.col("year").desc(), F.col("week").desc())


def stream_daily_payment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment counts by current status, kept current from a stream."""
    stream = _raw_stream(spark, source_dir, SUBSCRIPTION_PAYMENTS)
    root, run = _run_folder(spark)
    zones = Zones.create(spark, root, f"ll_{run}")
    table = zones.production_table("daily_payment_status")
    streams.daily_payment_status_stream(stream, table, f"{root}/checkpoints/payments").awaitTermination()
    return streams.read_report(spark, table).select("day", "pending", "success", "failed", "invalid")


def stream_invoice_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice items flattened into a child table as raw invoice rows stream in."""
    stream = _raw_stream(spark, source_dir, INVOICES)
    root, _ = _run_folder(spark)
    path = f"{root}/invoice_items"
    streams.invoice_items_stream(stream, path, f"{root}/checkpoints/items").awaitTermination()
    return spark.read.parquet(path)


def stream_ingest_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines ingested as a stream; loaded and rejected counts per collection."""
    prepare_session(spark)
    lines = streams.read_table_stream(spark, source_dir, "export_lines").select("collection", "line")
    root, run = _run_folder(spark)
    zones = Zones.create(spark, root, f"ll_{run}")
    streams.ingest_stream(lines, zones, f"{root}/checkpoints/ingest").awaitTermination()
    return streams.ingest_counts(spark, zones)


# Models and matching.

SCORING_AS_OF = datetime(2024, 9, 22, tzinfo=timezone.utc)


def churn_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn risk of active subscriptions as of the last snapshot day."""
    return models.churn_risk_scores(
        current_subscriptions(spark, source_dir), current_payments(spark, source_dir), SCORING_AS_OF
    )


def payment_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each pending payment fails, learned from decided payments."""
    return models.payment_failure_risk(current_payments(spark, source_dir), current_subscriptions(spark, source_dir))


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly successful revenue with a linear-trend forecast of the next months."""
    return models.revenue_forecast(current_payments(spark, source_dir))


def company_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of current companies that are probably one business entered twice."""
    return accounts.company_duplicate_candidates(current_companies(spark, source_dir), current_users(spark, source_dir))
