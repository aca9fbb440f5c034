"""Raw to staging: the latest version of each record, and invoice children.

Each entity job keeps the newest version per key over the whole appended
history. The two child tables flatten invoice lists; by default they flatten
every raw invoice row, all versions included, so each run appends a complete
flattening; the ``*_latest`` variants flatten only the current version of
each invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import utc_date
from ledgerline.operators import flatten_array, latest_per_key
from ledgerline.schemas import (
    COMPANIES,
    INVOICES,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    Entity,
)
from ledgerline.sources.raw import conform


def stage_entity(raw: DataFrame, ent: Entity) -> DataFrame:
    """Latest version per key of one entity, its columns unchanged."""
    return latest_per_key(conform(raw, ent), ent.key, tie_break=ent.version_columns)


def stage_users(raw: DataFrame) -> DataFrame:
    """Staging users: four columns, latest version per ``user_id``."""
    return stage_entity(raw, USERS)


def stage_companies(raw: DataFrame) -> DataFrame:
    """Staging companies: eight columns, latest version per ``company_id``."""
    return stage_entity(raw, COMPANIES)


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    """Staging subscriptions: latest version per key, categories unvalidated."""
    return stage_entity(raw, SUBSCRIPTIONS)


def stage_subscription_payments(raw: DataFrame) -> DataFrame:
    """Staging subscription payments: latest version per key, unvalidated."""
    return stage_entity(raw, SUBSCRIPTION_PAYMENTS)


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Staging invoices: latest version per key with both lists intact."""
    return stage_entity(raw, INVOICES)


def stage_invoice_items(invoices: DataFrame) -> DataFrame:
    """One (invoice_id, item_name, quantity, price) row per item element.

    Pass raw invoices to flatten every appended version, or staged invoices
    for the current versions only.
    """
    return flatten_array(
        invoices,
        "list_of_items",
        keep=["invoice_id"],
        fields={"item_name": "name", "quantity": "quantity", "price": "price"},
    )


def stage_invoice_payments(invoices: DataFrame) -> DataFrame:
    """One (invoice_id, payment_amount, payment_date) row per payment element,
    the payment time reduced to its UTC calendar day."""
    return flatten_array(
        invoices,
        "list_of_payments",
        keep=["invoice_id"],
        fields={
            "payment_amount": "amount",
            "payment_date": utc_date(F.col("_element").getField("date")),
        },
    )


def stage_invoice_items_latest(raw_invoices: DataFrame) -> DataFrame:
    """Item rows of the current version of each invoice only."""
    return stage_invoice_items(stage_invoices(raw_invoices))


def stage_invoice_payments_latest(raw_invoices: DataFrame) -> DataFrame:
    """Payment rows of the current version of each invoice only."""
    return stage_invoice_payments(stage_invoices(raw_invoices))
