"""Entities of the billing document store and their field names.

Every entity has a record key, a fixed list of columns in the raw, staging
and production zones, and ``extraction_date``, the time a snapshot copy was
taken. The column order after the key is also the tie-break order used when
two versions of a key share the newest ``extraction_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ITEM_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)
PAYMENT_TYPE = T.StructType(
    [
        T.StructField("amount", T.DoubleType()),
        T.StructField("date", T.TimestampType()),
    ]
)
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)
PAYMENTS_TYPE = T.ArrayType(PAYMENT_TYPE)

EXTRACTION_DATE = "extraction_date"

# Short field names of the source documents and the long names they are
# renamed to at ingest (one case-sensitive pass; nested fields untouched).
SHORT_TO_LONG = {
    "dci": "default_company",
    "c": "company_name",
    "co": "country",
    "st": "state",
    "cr": "currency",
    "ui": "company_id",
    "it": "list_of_items",
    "pm": "list_of_payments",
    "subType": "subscription_type",
    "billingPeriod": "billing_period",
    "startDate": "start_date",
    "endDate": "end_date",
    "nextBillingDate": "next_billing_date",
    "totalExcludingTax": "total_excluding_tax",
}

# Record keys are exported in capitalised form and stored in lower snake case.
KEY_FIELDS = {
    "User_ID": "user_id",
    "Company_ID": "company_id",
    "Subscription_ID": "subscription_id",
    "Invoice_ID": "invoice_id",
    "Subscription_Payments_ID": "subscription_payments_id",
}


@dataclass(frozen=True)
class Entity:
    """One collection of the document store and its tables."""

    name: str
    collection: str
    key: str
    schema: T.StructType
    source_names: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def version_columns(self) -> list[str]:
        """Columns other than the key and the stamp, in tie-break order."""
        return [c for c in self.columns if c not in (self.key, EXTRACTION_DATE)]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    def source_name(self, column: str) -> str:
        """The field name a column carries in exported documents."""
        return dict(self.source_names).get(column, column)

    def source_schema(self) -> T.StructType:
        """Declared fields of an exported document, under their short names."""
        return T.StructType(
            [T.StructField(self.source_name(f.name), f.dataType) for f in self.schema.fields]
        )


S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


USERS = Entity(
    "users",
    "User",
    "user_id",
    _schema(("user_id", S), ("email", S), ("default_company", S), (EXTRACTION_DATE, TS)),
    (("user_id", "User_ID"), ("default_company", "dci")),
)
COMPANIES = Entity(
    "companies",
    "Company",
    "company_id",
    _schema(
        ("company_id", S),
        ("owner", S),
        ("company_name", S),
        ("country", S),
        ("state", S),
        ("currency", S),
        ("email", S),
        (EXTRACTION_DATE, TS),
    ),
    (
        ("company_id", "Company_ID"),
        ("company_name", "c"),
        ("country", "co"),
        ("state", "st"),
        ("currency", "cr"),
    ),
)
SUBSCRIPTIONS = Entity(
    "subscriptions",
    "Subscription",
    "subscription_id",
    _schema(
        ("subscription_id", S),
        ("company_id", S),
        ("status", S),
        ("subscription_type", S),
        ("billing_period", S),
        ("start_date", TS),
        ("end_date", TS),
        ("next_billing_date", TS),
        (EXTRACTION_DATE, TS),
    ),
    (
        ("subscription_id", "Subscription_ID"),
        ("company_id", "ui"),
        ("subscription_type", "subType"),
        ("billing_period", "billingPeriod"),
        ("start_date", "startDate"),
        ("end_date", "endDate"),
        ("next_billing_date", "nextBillingDate"),
    ),
)
INVOICES = Entity(
    "invoices",
    "Invoice",
    "invoice_id",
    _schema(
        ("invoice_id", S),
        ("company_id", S),
        ("list_of_items", ITEMS_TYPE),
        ("list_of_payments", PAYMENTS_TYPE),
        (EXTRACTION_DATE, TS),
    ),
    (
        ("invoice_id", "Invoice_ID"),
        ("company_id", "ui"),
        ("list_of_items", "it"),
        ("list_of_payments", "pm"),
    ),
)
SUBSCRIPTION_PAYMENTS = Entity(
    "subscription_payments",
    "Subscription_Payments",
    "subscription_payments_id",
    _schema(
        ("subscription_payments_id", S),
        ("subscription_id", S),
        ("date", TS),
        ("billing_period", S),
        ("amount", D),
        ("tax", D),
        ("total_excluding_tax", D),
        ("status", S),
        (EXTRACTION_DATE, TS),
    ),
    (
        ("subscription_payments_id", "Subscription_Payments_ID"),
        ("subscription_id", "Subscription_ID"),
        ("billing_period", "billingPeriod"),
        ("total_excluding_tax", "totalExcludingTax"),
    ),
)

ENTITIES = (USERS, COMPANIES, SUBSCRIPTIONS, SUBSCRIPTION_PAYMENTS, INVOICES)
BY_NAME = {e.name: e for e in ENTITIES}
BY_COLLECTION = {e.collection: e for e in ENTITIES}

# Allowed category values; anything else becomes NULL and the row is kept.
SUBSCRIPTION_STATUSES = ("active", "cancelled", "terminated")
SUBSCRIPTION_TYPES = ("started", "pro")
BILLING_CYCLES = ("month", "annual")
PAYMENT_STATUSES = ("pending", "success", "failed")

ALLOWED_VALUES = {
    ("subscriptions", "status"): SUBSCRIPTION_STATUSES,
    ("subscriptions", "subscription_type"): SUBSCRIPTION_TYPES,
    ("subscriptions", "billing_period"): BILLING_CYCLES,
    ("subscription_payments", "status"): PAYMENT_STATUSES,
}

# Fixed output schemas of the child and report tables.
INVOICE_ITEMS_SCHEMA = _schema(("invoice_id", S), ("item_name", S), ("quantity", L), ("price", D))
INVOICE_PAYMENTS_SCHEMA = _schema(("invoice_id", S), ("payment_amount", D), ("payment_date", DT))
ITEMS_SCHEMA = _schema(
    ("item_id", S), ("name", S), ("quantity", L), ("price", D), (EXTRACTION_DATE, TS)
)
REJECTS_SCHEMA = _schema(("record", S), ("stage", S), ("reason", S))
