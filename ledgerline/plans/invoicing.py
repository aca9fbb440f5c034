"""Invoice analytics over the current invoice versions.

Totals are folded over each invoice's own lists with higher-order functions,
so per-invoice figures need no explode and no shuffle; only the per-company
and per-item rollups group rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import POSITION, sequence_within_groups

from ledgerline.functions import month_start, utc_date
from ledgerline.operators import flatten_array


def items_total(items: Column | str = "list_of_items") -> Column:
    """Sum of quantity times price over elements with both set; 0 if none."""
    items = F.col(items) if isinstance(items, str) else items
    priced = F.filter(items, lambda e: e["quantity"].isNotNull() & e["price"].isNotNull())
    return F.aggregate(
        priced, F.lit(0.0).cast("double"), lambda acc, e: acc + e["quantity"] * e["price"]
    )


def paid_total(payments: Column | str = "list_of_payments") -> Column:
    """Sum of non-NULL payment amounts; 0 if none."""
    payments = F.col(payments) if isinstance(payments, str) else payments
    paid = F.filter(payments, lambda e: e["amount"].isNotNull())
    return F.aggregate(paid, F.lit(0.0).cast("double"), lambda acc, e: acc + e["amount"])


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Per current invoice: item count and total, payments and balance."""
    keyed = invoices.where(F.col("invoice_id").isNotNull())
    return keyed.select(
        "invoice_id",
        "company_id",
        F.size(F.coalesce("list_of_items", F.array())).cast("bigint").alias("item_count"),
        F.coalesce(items_total(), F.lit(0.0)).alias("items_total"),
        F.size(F.coalesce("list_of_payments", F.array())).cast("bigint").alias("payment_count"),
        F.coalesce(paid_total(), F.lit(0.0)).alias("paid_total"),
    ).withColumn("balance", F.col("items_total") - F.col("paid_total"))


def outstanding_by_company(invoices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per company: current invoices not fully paid and the amount due."""
    totals = invoice_totals(invoices).where(
        F.col("company_id").isNotNull() & (F.col("balance") > F.lit(tolerance))
    )
    return totals.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), F.sum("balance").alias("amount_due")
    )


def company_monthly_collections(invoices: DataFrame) -> DataFrame:
    """Money collected per company and UTC calendar month of payment."""
    keyed = invoices.where(F.col("invoice_id").isNotNull() & F.col("company_id").isNotNull())
    payments = flatten_array(
        keyed,
        "list_of_payments",
        keep=["company_id"],
        fields={"amount": "amount", "date": "date"},
    ).where(F.col("date").isNotNull())
    return payments.groupBy("company_id", month_start(utc_date("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("collected"),
    )


def top_items_by_revenue(invoices: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` item names by billed value, ties by name (code point)."""
    keyed = invoices.where(F.col("invoice_id").isNotNull())
    items = flatten_array(
        keyed,
        "list_of_items",
        keep=["invoice_id"],
        fields={"name": "name", "quantity": "quantity", "price": "price"},
    ).where(F.col("name").isNotNull())
    value = F.when(
        F.col("quantity").isNotNull() & F.col("price").isNotNull(), F.col("quantity") * F.col("price")
    )
    per_name = items.groupBy("name").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.countDistinct("invoice_id").alias("invoices"),
    )
    order = [F.col("revenue").desc(), F.col("name").asc()]
    best = per_name.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "name",
        "revenue",
        "quantity",
        "invoices",
    )


def top_companies_by_invoices(invoices: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` companies by current invoices and their share of all."""
    keyed = invoices.where(F.col("invoice_id").isNotNull())
    overall = keyed.select(F.count(F.lit(1))).scalar()
    per_company = keyed.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("invoices")
    )
    order = [F.col("invoices").desc(), F.col("company_id").asc()]
    best = per_company.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "company_id",
        "invoices",
        (F.col("invoices") / overall).alias("share"),
    )


def invoice_aging(invoices: DataFrame, terms: DataFrame, as_of: date) -> DataFrame:
    """Open balances per company, split by days overdue at ``as_of``.

    An invoice is due on the UTC day that its latest terms name. Balances of
    half a cent or less are settled.
    """
    latest = terms.groupBy(F.col("invoice_id").alias("_iid")).agg(F.max(F.struct("terms_id", "due_date")).alias("_terms"))
    totals = invoice_totals(invoices).where(F.col("company_id").isNotNull() & (F.col("balance") > 0.005))
    aged = totals.join(latest, totals["invoice_id"] == latest["_iid"], "left").withColumn(
        "_age", F.datediff(F.lit(as_of), utc_date("_terms.due_date"))
    )
    age = F.col("_age")
    split = {
        "not_due": age < 0,
        "days_0_30": age.between(0, 30),
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "no_due_date": age.isNull(),
    }
    return aged.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        F.sum("balance").alias("amount_due"),
        *[F.coalesce(F.sum(F.when(when, F.col("balance"))), F.lit(0.0)).alias(name) for name, when in split.items()],
    )


def company_account_statement(invoices: DataFrame, terms: DataFrame) -> DataFrame:
    """Every company's invoices and the payments received on them, numbered by date, with a running balance.

    An invoice counts with its items' total on its agreed issue date, a
    payment on its own date and below zero. Balances are added up in decimals
    over range partitions, so a company with most of all entries is spread
    over several tasks.
    """
    agreed = terms.where(F.col("invoice_id").isNotNull()).groupBy(F.col("invoice_id").alias("_iid")).agg(
        F.max(F.struct("terms_id", "issue_date"))["issue_date"].alias("issue_date")
    )
    own = invoices.where(F.col("invoice_id").isNotNull() & F.col("company_id").isNotNull())
    lines = F.filter("list_of_items", lambda x: x["quantity"].isNotNull() & x["price"].isNotNull())
    total = F.aggregate(F.coalesce(lines, F.array().cast(own.schema["list_of_items"].dataType)), F.lit(0.0), lambda s, x: s + x["quantity"] * x["price"])
    issued = own.join(agreed, F.col("invoice_id") == F.col("_iid"), "left").select(
        "company_id", F.col("issue_date").alias("entry_date"), F.lit("invoice").alias("kind"), "invoice_id", F.lit(-1).alias("_at"), total.alias("amount")
    )
    received = own.select("company_id", "invoice_id", F.posexplode("list_of_payments").alias("_at", "_paid")).select(
        "company_id", F.col("_paid.date").alias("entry_date"), F.lit("payment").alias("kind"), "invoice_id", "_at",
        F.coalesce(-F.col("_paid.amount"), F.lit(0.0)).alias("amount"),
    )
    entries = issued.unionByName(received).withColumn("_money", F.col("amount").cast("decimal(28,6)"))
    order = [F.col("entry_date").asc_nulls_last(), F.col("kind"), F.col("invoice_id"), F.col("_at")]
    return sequence_within_groups(entries, ["company_id"], order, sums=["_money"]).select(
        "company_id", F.col(POSITION).alias("entry"), "entry_date", "kind", "invoice_id", "amount",
        F.round("_sum__money", 2).cast("double").alias("balance"),
    )
