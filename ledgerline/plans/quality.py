"""Data-quality audits of the raw history and the current state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import period_end, period_start, utc_date, with_normalized_text
from ledgerline.operators import flatten_array
from ledgerline.schemas import ALLOWED_VALUES, BY_NAME, EXTRACTION_DATE


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_raw_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL, lists element
    by element) and the exact copies left by retried appends."""
    frames = []
    for name, df in raw.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            copies.agg(
                F.sum("_n").cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                "distinct_rows",
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows"))
                .cast("bigint")
                .alias("duplicate_rows"),
            )
        )
    return _union(frames)


def extraction_batches(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and UTC extraction day: rows, distinct keys, NULL keys."""
    frames = []
    for name, df in raw.items():
        key = F.col(BY_NAME[name].key)
        frames.append(
            df.groupBy(utc_date(EXTRACTION_DATE).alias("extraction_day"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(key).alias("distinct_keys"),
                F.count(F.when(key.isNull(), F.lit(1))).alias("null_keys"),
            )
            .select(F.lit(name).alias("table_name"), "extraction_day", "rows", "distinct_keys", "null_keys")
        )
    return _union(frames)


def latest_stamp_ties(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Keys whose newest stamp is shared by two or more distinct rows."""
    frames = []
    for name, df in raw.items():
        key = BY_NAME[name].key
        distinct = df.where(F.col(key).isNotNull()).dropDuplicates()
        per_stamp = distinct.groupBy(key, EXTRACTION_DATE).agg(F.count(F.lit(1)).alias("versions"))
        newest = per_stamp.groupBy(key).agg(
            F.max(F.struct(EXTRACTION_DATE, "versions")).alias("_top")
        )
        frames.append(
            newest.where(F.col("_top.versions") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("record_id"),
                F.col("_top").getField(EXTRACTION_DATE).alias(EXTRACTION_DATE),
                F.col("_top.versions").cast("bigint").alias("versions"),
            )
        )
    return _union(frames)


def null_key_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows without their record key, and all rows."""
    frames = []
    for name, df in raw.items():
        key = F.col(BY_NAME[name].key)
        frames.append(
            df.agg(
                F.count(F.when(key.isNull(), F.lit(1))).alias("null_key_rows"),
                F.count(F.lit(1)).alias("total_rows"),
            ).select(F.lit(name).alias("table_name"), "null_key_rows", "total_rows")
        )
    return _union(frames)


def category_quality_report(current: Mapping[str, DataFrame]) -> DataFrame:
    """Stored category values that validation discards, with their counts.

    ``current`` maps a table name to its latest versions before validation.
    """
    frames = []
    for (table, column), allowed in ALLOWED_VALUES.items():
        df = current[table]
        value = F.col(column)
        frames.append(
            df.where(value.isNotNull() & ~value.isin(list(allowed)))
            .groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"
            )
        )
    return _union(frames)


def period_parse_failures(payments: DataFrame) -> DataFrame:
    """Payments whose period text does not give both a start and an end."""
    checked = payments.select(
        "subscription_payments_id",
        "billing_period",
        period_start("billing_period").isNotNull().alias("start_ok"),
        period_end("billing_period").isNotNull().alias("end_ok"),
    )
    return checked.where(~(F.col("start_ok") & F.col("end_ok")))


def tax_consistency_check(payments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Payments whose amount differs from tax plus the net amount."""
    difference = F.col("amount") - F.col("tax") - F.col("total_excluding_tax")
    return payments.where(
        F.col("amount").isNotNull()
        & F.col("tax").isNotNull()
        & F.col("total_excluding_tax").isNotNull()
        & (F.abs(difference) > F.lit(tolerance))
    ).select("subscription_payments_id", "amount", "tax", "total_excluding_tax", difference.alias("difference"))


def orphans(current: DataFrame, key: str, reference: str, known: DataFrame, known_key: str) -> DataFrame:
    """Current rows whose non-NULL ``reference`` matches no ``known_key``.

    An anti join: adaptive execution broadcasts the key list when its
    measured size is small, and splits a hot reference value otherwise.
    """
    ids = known.select(F.col(known_key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    refs = current.where(F.col(reference).isNotNull()).select(key, reference)
    return refs.join(ids, refs[reference] == ids["_known"], "left_anti")


def company_owner_mismatch(companies: DataFrame, users: DataFrame) -> DataFrame:
    """Current companies whose owner's default company is another company."""
    owners = users.where(F.col("default_company").isNotNull()).select(
        F.col("user_id").alias("_owner"), F.col("default_company").alias("owner_default_company")
    )
    named = companies.where(F.col("company_id").isNotNull() & F.col("owner").isNotNull())
    joined = named.join(owners, named["owner"] == owners["_owner"], "inner")
    return joined.where(F.col("owner_default_company") != F.col("company_id")).select(
        "company_id", "owner", "owner_default_company"
    )


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Normalised email addresses held by two or more current users."""
    keyed = with_normalized_text(
        users.where(F.col("user_id").isNotNull()).select("user_id", "email"), {"email_normalized": "email"}
    ).select("user_id", "email_normalized")
    groups = keyed.where(F.col("email_normalized").isNotNull()).groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
    )
    return groups.where(F.col("user_count") >= 2)


def invoice_item_anomalies(invoices: DataFrame) -> DataFrame:
    """Items of current invoices with missing or impossible quantity or price."""
    items = flatten_array(
        invoices,
        "list_of_items",
        keep=["invoice_id"],
        fields={"name": "name", "quantity": "quantity", "price": "price"},
        position="position",
    )
    q, p = F.col("quantity"), F.col("price")
    issue = (
        F.when(q.isNull(), F.lit("quantity_missing"))
        .when(q <= 0, F.lit("quantity_not_positive"))
        .when(p.isNull(), F.lit("price_missing"))
        .when(p < 0, F.lit("price_negative"))
    )
    return items.withColumn("issue", issue).where(F.col("issue").isNotNull())
