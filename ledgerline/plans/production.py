"""Staging to production: validated categories, dates and billing periods.

Production jobs deduplicate again so each is correct on its own input: on a
staged, already unique table the second grouping reuses the first one's
partitioning and costs no extra shuffle within one plan. Deduplication always
happens on the stored values, before validation, so a newer invalid version
still beats an older valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import null_unless_in, split_date_range, utc_date
from ledgerline.operators import flatten_array, latest_per_key
from ledgerline.plans.staging import stage_entity
from ledgerline.schemas import (
    BILLING_CYCLES,
    COMPANIES,
    INVOICES,
    PAYMENT_STATUSES,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTION_STATUSES,
    SUBSCRIPTION_TYPES,
    SUBSCRIPTIONS,
    USERS,
)


def publish_users(staged: DataFrame) -> DataFrame:
    """Production users: latest row per ``user_id``, all columns."""
    return stage_entity(staged, USERS)


def publish_companies(staged: DataFrame) -> DataFrame:
    """Production companies: latest row per ``company_id``, all columns."""
    return stage_entity(staged, COMPANIES)


def publish_invoices(staged: DataFrame) -> DataFrame:
    """Production invoices: latest row per ``invoice_id`` with nested lists."""
    return stage_entity(staged, INVOICES)


def validate_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Null out off-list categories and reduce start and end to UTC dates.

    ``next_billing_date`` and ``extraction_date`` stay timestamps.
    """
    return subscriptions.withColumns(
        {
            "status": null_unless_in("status", SUBSCRIPTION_STATUSES),
            "subscription_type": null_unless_in("subscription_type", SUBSCRIPTION_TYPES),
            "billing_period": null_unless_in("billing_period", BILLING_CYCLES),
            "start_date": utc_date("start_date"),
            "end_date": utc_date("end_date"),
        }
    )


def publish_subscriptions(staged: DataFrame) -> DataFrame:
    """Production subscriptions: latest version, then validated."""
    return validate_subscriptions(stage_entity(staged, SUBSCRIPTIONS))


def validate_payments(payments: DataFrame) -> DataFrame:
    """Null out an off-list payment status; amounts pass through."""
    return payments.withColumn("status", null_unless_in("status", PAYMENT_STATUSES))


def publish_subscription_payments(staged: DataFrame) -> DataFrame:
    """Production subscription payments: latest version, status validated."""
    return validate_payments(stage_entity(staged, SUBSCRIPTION_PAYMENTS))


def publish_items(staged_invoices: DataFrame) -> DataFrame:
    """Production items: one row per line item of each current invoice.

    ``item_id`` is the invoice id, a colon and the zero-based position; it is
    NULL when the invoice id is. Identical lines each keep their own row.
    """
    current = stage_entity(staged_invoices, INVOICES)
    items = flatten_array(
        current,
        "list_of_items",
        keep=["invoice_id", "extraction_date"],
        fields={"name": "name", "quantity": "quantity", "price": "price"},
        position="position",
    )
    return items.select(
        F.concat(F.col("invoice_id"), F.lit(":"), F.col("position").cast("string")).alias("item_id"),
        "name",
        "quantity",
        "price",
        "extraction_date",
    )


def derive_payment_periods(payments: DataFrame, column: str = "billing_period") -> DataFrame:
    """Add ``start_date`` and ``end_date`` parsed from the period text.

    Keeps every row and column. Bad text yields NULL dates, never an error.
    """
    return split_date_range(payments, column)


PAYMENT_PERIOD_COLUMNS = [
    "subscription_payments_id",
    "subscription_id",
    "date",
    "billing_period",
    "amount",
    "tax",
    "total_excluding_tax",
    "start_date",
    "end_date",
    "extraction_date",
]


def publish_payment_periods(derived: DataFrame, keep_status: bool = False) -> DataFrame:
    """Latest row per payment with parsed periods, without ``status`` unless
    ``keep_status`` is set."""
    current = latest_per_key(derived, "subscription_payments_id")
    columns = list(PAYMENT_PERIOD_COLUMNS)
    if keep_status:
        columns.insert(7, "status")
    return current.select(*columns)
