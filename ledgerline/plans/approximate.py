"""Sketch-based reports: distinct counts, quantiles and heavy hitters.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles and a frequent-items
pass for heavy hitters. All merge partial sketches across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, utc_date
from ledgerline.operators import flatten_array
from ledgerline.plans.invoicing import items_total


def approx_distinct_payers_monthly(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscriptions with a successful payment per UTC
    month (HyperLogLog++, relative standard deviation ``rsd``)."""
    paid = payments.where(
        (F.col("status") == "success") & F.col("date").isNotNull() & F.col("subscription_id").isNotNull()
    )
    return paid.groupBy(month_start(utc_date("date")).alias("month")).agg(
        F.approx_count_distinct("subscription_id", rsd).alias("payers")
    )


def approx_invoice_total_quantiles(
    invoices: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of current invoice item totals; the rank error
    is at most 1/``accuracy`` of the row count."""
    totals = invoices.where(F.col("invoice_id").isNotNull()).select(
        F.coalesce(items_total(), F.lit(0.0)).alias("total")
    )
    qs = list(quantiles)
    values = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_values"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_values").alias("value"))).alias("_q")
    ).select(F.col("_q.quantile").alias("quantile"), F.col("_q.value").alias("value"))


def approx_heavy_invoicing_companies(invoices: DataFrame, share: float = 0.01) -> DataFrame:
    """Companies issuing at least ``share`` of all invoice rows.

    A frequent-items pass over partitions finds every value above half the
    threshold, with at most 2/``share`` candidates in all, so the candidate
    list has a proven size bound and can be broadcast. The candidates are
    then counted exactly and those at or above the threshold kept.
    """
    total = invoices.select(F.count(F.lit(1))).scalar()
    frequent = invoices.where(F.col("company_id").isNotNull()).stat.freqItems(["company_id"], share / 2)
    candidates = frequent.select(F.explode("company_id_freqItems").alias("company_id"))
    counted = invoices.join(F.broadcast(candidates), "company_id", "left_semi").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.where(F.col("rows") >= F.lit(share) * total)


def approx_distinct_items_per_company(invoices: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct item names per company on current invoices.

    The sketch is exact for few names and grows with them up to 2**``precision`` registers.
    """
    keyed = invoices.where(F.col("invoice_id").isNotNull() & F.col("company_id").isNotNull())
    items = flatten_array(keyed, "list_of_items", keep=["company_id"], fields={"name": "name"})
    return items.where(F.col("name").isNotNull()).groupBy("company_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", precision)).alias("distinct_items")
    )
