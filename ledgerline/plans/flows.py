"""End-to-end jobs that read and write zone tables.

The data requires ingest, then staging, then production; the billing-period
refresh and the churn report can follow in either order. Each step writes
each of its tables once, through the safe replacement of ``tables``, so a
failed step leaves every earlier table readable and later steps do not run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import stamp_extraction
from ledgerline.plans import churn, production, staging
from ledgerline.schemas import (
    ALLOWED_VALUES,
    ENTITIES,
    EXTRACTION_DATE,
    INVOICE_ITEMS_SCHEMA,
    INVOICE_PAYMENTS_SCHEMA,
    INVOICES,
    ITEMS_SCHEMA,
    REJECTS_SCHEMA,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTIONS,
    Entity,
)
from ledgerline.sources.documents import parse_export, read_documents, rejected_documents
from ledgerline.sources.raw import conform
from ledgerline.sources.tables import (
    LOAD,
    Zones,
    append_once,
    ensure_table,
    insert_columns,
    reload_table,
    replace_table,
    table_exists,
    withdraw_load,
)

# Stored rejects also carry the stamp of the batch they came from.
REJECTS_TABLE_SCHEMA = T.StructType(REJECTS_SCHEMA.fields + [T.StructField("batch", T.TimestampType())])

STAGING_TABLES = [e.name for e in ENTITIES] + ["invoice_items", "invoice_payments"]
PRODUCTION_TABLES = ["users", "companies", "subscriptions", "invoices", "subscription_payments"]


def run_together(steps: list[Callable[[], None]]) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each step is one job writing its own table; submitting them together
    lets small tables share the cluster instead of queueing. All steps run to
    completion, then the first error (if any) is raised.
    """
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def attach_raw_history(spark: SparkSession, zones: Zones, source_dir: str) -> None:
    """Register existing raw history files (``raw_<entity>.parquet``) as
    read-only raw tables, without copying them."""
    for ent in ENTITIES:
        name = zones.raw_table(ent.name)
        if not table_exists(spark, name):
            spark.catalog.createTable(
                name.replace("`", ""),
                path=f"{source_dir.rstrip('/')}/{ent.raw_table}.parquet",
                source="parquet",
            )


def seed_raw_history(
    spark: SparkSession, zones: Zones, source_dir: str, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Copy existing raw history files of ``entities`` into writable raw
    tables, so that new batches can be appended to them."""
    def copy(ent: Entity) -> None:
        df = spark.read.parquet(f"{source_dir.rstrip('/')}/{ent.raw_table}.parquet")
        replace_table(conform(df, ent), zones.raw_table(ent.name))

    run_together([lambda ent=ent: copy(ent) for ent in entities])


def append_together(rows: dict[str, DataFrame], run: str) -> None:
    """Append the rows of a run to several tables at once, or to none of them if an append raises an error.

    What an earlier attempt of the same run has appended is replaced.
    """
    spark = next(iter(rows.values())).sparkSession

    def append(df: DataFrame, table: str) -> None:
        withdraw_load(spark, table, run)
        if LOAD not in spark.table(table).columns:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({LOAD} string)")
        insert_columns(df.withColumn(LOAD, F.lit(run)), table)

    try:
        run_together([lambda table=table, df=df: append(df, table) for table, df in rows.items()])
    except Exception:
        for table in rows:
            spark.catalog.refreshTable(table)
            withdraw_load(spark, table, run)
        raise


def count_rows(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of tables given by their short names."""
    frames = [
        spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(short).alias("table_name"), "row_count"
        )
        for short, full in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def batch_stamp(at: datetime | None) -> datetime:
    stamp = at or datetime.now(timezone.utc).replace(microsecond=0)
    return stamp if stamp.tzinfo else stamp.replace(tzinfo=timezone.utc)


def stamp_literal(stamp: datetime):
    return F.lit(stamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def load_name(stamp: datetime, lines: DataFrame) -> str:
    """A name for a batch of export lines: the same for the same lines under the same stamp, in any order."""
    mark = F.xxhash64("collection", "line")
    count, total = lines.agg(F.count("*"), F.sum(mark.cast("decimal(20,0)"))).first()
    return f"{stamp.astimezone(timezone.utc).isoformat()} {count} {total or 0}"


def ingest_collections(
    spark: SparkSession, lines: DataFrame, zones: Zones, at: datetime | None = None, delivery: str | None = None
) -> DataFrame:
    """Land one stamped, renamed snapshot of every collection in raw.

    Every loaded row of the batch gets the same stamp ``at`` (default: now,
    in whole seconds), replacing any ``extraction_date`` the document
    carried. Rows are appended to the raw table of their collection by
    column name; unreadable lines go to ``raw.rejects`` with the raw text,
    the collection and the reason. All carry the name of the ``delivery``, by
    default made from the stamp and the lines. Ingesting a delivery again
    skips what is stored in full and replaces what is there in part, so a
    restart after a stop loads each line once; other deliveries stay as they
    are, also those of the same stamp. Returns loaded and rejected counts per
    collection.
    """
    stamp = batch_stamp(at)
    delivery = delivery or load_name(stamp, lines)
    parsed = parse_export(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.groupBy("collection").agg(
            F.count(F.when(F.col("_reason").isNull(), F.lit(1))).alias("loaded"),
            F.count(F.when(F.col("_reason").isNotNull(), F.lit(1))).alias("rejected"),
        )
        summary = [tuple(r) for r in counts.collect()]
        rejects_table = zones.raw_table("rejects")
        ensure_table(spark, rejects_table, REJECTS_TABLE_SCHEMA)
        rejects = rejected_documents(parsed).withColumn("batch", stamp_literal(stamp))
        append_once(rejects, rejects_table, delivery, sum(rejected for _, _, rejected in summary))
        expected = {collection: loaded for collection, loaded, _ in summary}

        def land(ent: Entity) -> None:
            rows = stamp_extraction(read_documents(parsed, ent), stamp_literal(stamp))
            ensure_table(spark, zones.raw_table(ent.name), ent.schema)
            append_once(rows, zones.raw_table(ent.name), delivery, expected.get(ent.collection, 0))

        run_together([lambda ent=ent: land(ent) for ent in ENTITIES])
    finally:
        parsed.unpersist()
    schema = "collection string, loaded bigint, rejected bigint"
    known = {c for c, _, _ in summary}
    rows = summary + [(e.collection, 0, 0) for e in ENTITIES if e.collection not in known]
    return spark.createDataFrame(rows, schema)


def refresh_staging(
    spark: SparkSession, zones: Zones, children: str = "append_raw", run: str | None = None
) -> DataFrame:
    """Build the seven staging tables from the raw history.

    The four entity tables are replaced whole; staging invoices are created
    if absent and reloaded keeping their schema. With ``children="append_raw"``
    the item and payment child tables are created if absent and receive the
    flattening of every raw invoice row, appended after all entity tables
    are in place, so a failed run appends nothing. A repeated ``run`` of the
    same name replaces what it appended before. ``"replace_latest"``
    flattens the current invoices instead and replaces both child tables,
    so reruns give identical tables.
    """
    if children not in ("append_raw", "replace_latest"):
        raise ValueError("children must be 'append_raw' or 'replace_latest'")
    raw = {e.name: spark.table(zones.raw_table(e.name)) for e in ENTITIES}
    invoices_table = zones.staging_table(INVOICES.name)
    ensure_table(spark, invoices_table, INVOICES.schema)

    def stage(ent: Entity) -> Callable[[], None]:
        if ent is INVOICES:
            return lambda: reload_table(staging.stage_invoices(raw[INVOICES.name]), invoices_table)
        return lambda: replace_table(staging.stage_entity(raw[ent.name], ent), zones.staging_table(ent.name))

    run_together([stage(ent) for ent in ENTITIES])
    items_table = zones.staging_table("invoice_items")
    payments_table = zones.staging_table("invoice_payments")
    if children == "append_raw":
        ensure_table(spark, items_table, INVOICE_ITEMS_SCHEMA)
        ensure_table(spark, payments_table, INVOICE_PAYMENTS_SCHEMA)
        append_together(
            {
                items_table: staging.stage_invoice_items(raw[INVOICES.name]),
                payments_table: staging.stage_invoice_payments(raw[INVOICES.name]),
            },
            run or uuid.uuid4().hex,
        )
    else:
        current = spark.table(invoices_table)
        run_together(
            [
                lambda: replace_table(staging.stage_invoice_items(current), items_table),
                lambda: replace_table(staging.stage_invoice_payments(current), payments_table),
            ]
        )
    return count_rows(spark, {t: zones.staging_table(t) for t in STAGING_TABLES})


def _nulled_values(staged: DataFrame, table: str) -> DataFrame:
    checks = [
        F.count(F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)), F.lit(1)))
        for (t, column), allowed in ALLOWED_VALUES.items()
        if t == table
    ]
    if not checks:
        return staged.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("nulled_values"))
    total = checks[0]
    for c in checks[1:]:
        total = total + c
    return staged.agg(total.cast("bigint").alias("nulled_values"))


def refresh_production(spark: SparkSession, zones: Zones, items: bool = False) -> DataFrame:
    """Publish the five production entity tables from staging.

    Each is replaced whole with the latest row per key, subscriptions and
    payments with their categories validated. ``items=True`` also publishes
    production items flattened from the current invoices (created if absent,
    rows replaced). Returns row counts per table, and without items the
    number of values validation turned NULL.
    """
    publish = {
        "users": production.publish_users,
        "companies": production.publish_companies,
        "subscriptions": production.publish_subscriptions,
        "invoices": production.publish_invoices,
        "subscription_payments": production.publish_subscription_payments,
    }
    run_together(
        [
            (lambda name=name, job=job: replace_table(
                job(spark.table(zones.staging_table(name))), zones.production_table(name)
            ))
            for name, job in publish.items()
        ]
    )
    tables = {t: zones.production_table(t) for t in PRODUCTION_TABLES}
    if items:
        items_table = zones.production_table("items")
        ensure_table(spark, items_table, ITEMS_SCHEMA)
        current = spark.table(zones.staging_table(INVOICES.name))
        reload_table(production.publish_items(current), items_table)
        tables["items"] = items_table
        return count_rows(spark, tables)
    counts = count_rows(spark, tables)
    nulled = [
        _nulled_values(spark.table(zones.staging_table(t)), t).select(
            F.lit(t).alias("_table"), "nulled_values"
        )
        for t in PRODUCTION_TABLES
    ]
    all_nulled = nulled[0]
    for n in nulled[1:]:
        all_nulled = all_nulled.unionByName(n)
    return counts.join(all_nulled, counts["table_name"] == all_nulled["_table"], "left").select(
        "table_name", "row_count", F.coalesce("nulled_values", F.lit(0)).cast("bigint").alias("nulled_values")
    )


def refresh_billing_periods(spark: SparkSession, zones: Zones, keep_status: bool = False) -> DataFrame:
    """Rewrite production subscription payments in place with parsed periods.

    One plan reads the production table, parses the periods, keeps the
    latest row per payment and replaces the same table: the new version is
    written in full before the old one is swapped out, so a failure
    publishes nothing and a rerun yields the same table.
    """
    name = zones.production_table(SUBSCRIPTION_PAYMENTS.name)
    current = spark.table(name)
    if "start_date" in current.columns:
        current = current.drop("start_date", "end_date")
    if "status" not in current.columns:
        current = current.withColumn("status", F.lit(None).cast("string"))
    derived = production.derive_payment_periods(current)
    replace_table(production.publish_payment_periods(derived, keep_status=keep_status), name)
    return spark.table(name)


def refresh_churn_report(spark: SparkSession, zones: Zones) -> DataFrame:
    """Recompute the weekly churn report from production subscriptions and
    store it whole; read back newest week first."""
    name = zones.production_table("weekly_churn")
    report = churn.weekly_churn(spark.table(zones.production_table(SUBSCRIPTIONS.name)))
    replace_table(report, name)
    return spark.table(name).orderBy(F.col("year").desc(), F.col("week").desc())


def full_refresh_run(
    spark: SparkSession, zones: Zones, lines: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Ingest a batch, rebuild staging and production, refresh billing
    periods and the churn report; return the stored report.

    Steps run in order and an error stops the rest. Rerunning with the same
    ``at`` and lines resumes without loading the batch, or appending invoice
    items and payments, twice.
    """
    run = load_name(batch_stamp(at), lines)
    ingest_collections(spark, lines, zones, at, run)
    refresh_staging(spark, zones, run=run)
    refresh_production(spark, zones)
    refresh_billing_periods(spark, zones)
    return refresh_churn_report(spark, zones)


def stage_and_publish(spark: SparkSession, zones: Zones, ent: Entity) -> None:
    """Build one entity's staging and production tables from raw."""
    raw = spark.table(zones.raw_table(ent.name))
    replace_table(staging.stage_entity(raw, ent), zones.staging_table(ent.name))
    staged = spark.table(zones.staging_table(ent.name))
    publishers = {
        SUBSCRIPTIONS.name: production.publish_subscriptions,
        SUBSCRIPTION_PAYMENTS.name: production.publish_subscription_payments,
    }
    job = publishers.get(ent.name, lambda df: staging.stage_entity(df, ent))
    replace_table(job(staged), zones.production_table(ent.name))
