"""Jobs that take rows out of the stored history: erased accounts, withdrawn batches, superfluous versions.

Every table is rewritten in full beside the old one and then swapped in, so a
stopped job loses nothing else. What a job has decided to remove, and its
counts, are stored before the first table changes: once rows are gone, their
references can't be followed any more. A repeated job goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import utc_date
from ledgerline.operators.sequence import LAST, POSITION, sequence_within_groups
from ledgerline.plans import flows, production, staging
from ledgerline.plans.history import source_deletions
from ledgerline.schemas import (
    COMPANIES,
    ENTITIES,
    EXTRACTION_DATE,
    INVOICES,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    Entity,
)
from ledgerline.session import stored
from ledgerline.sources.raw import conform
from ledgerline.sources.tables import LOAD, Zones, drop_table, reload_table, replace_table, table_exists

CHILD_TABLES = ("invoice_items", "invoice_payments")


def _raw_tables(spark: SparkSession, zones: Zones) -> dict[str, DataFrame]:
    return {e.name: spark.table(zones.raw_table(e.name)) for e in ENTITIES}


def _all_together(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _decided(spark: SparkSession, name: str, decide: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` that a stopped run left, or else what ``decide`` gives, stored under that name."""
    if not table_exists(spark, name):
        replace_table(decide(), name)
    return spark.table(name)


def accounts_to_purge(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, record_id) of users deleted at the source and of all that belongs to them.

    That is the companies whose current owner such a user is, those companies'
    current subscriptions and invoices, and the payments of these subscriptions.
    """

    def owned(ent: Entity, reference: str, owners: DataFrame) -> DataFrame:
        current = staging.stage_entity(raw[ent.name], ent).where(F.col(ent.key).isNotNull())
        own = owners.select(F.col("record_id").alias("_owner"))
        found = current.join(own, F.col(reference) == F.col("_owner"), "left_semi")
        return stored(found.select(F.lit(ent.name).alias("table_name"), F.col(ent.key).alias("record_id")))

    users = stored(source_deletions({USERS.name: raw[USERS.name]}).select("table_name", "record_id"))
    companies = owned(COMPANIES, "owner", users)
    subscriptions = owned(SUBSCRIPTIONS, "company_id", companies)
    return _all_together(
        [users, companies, subscriptions, owned(INVOICES, "company_id", companies), owned(SUBSCRIPTION_PAYMENTS, "subscription_id", subscriptions)]
    )


def purge_deleted_accounts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Erase accounts deleted at the source from all zones: every version, in raw, staging and production.

    Returns per raw table the distinct keys and the rows removed, and the rows
    that remain. Rows without a key stay. No purged row or key is kept anywhere.
    """
    keys_table, counts_table = zones.raw_table("purge_keys"), zones.raw_table("purge_counts")
    keys = _decided(spark, keys_table, lambda: accounts_to_purge(_raw_tables(spark, zones)))

    def counted() -> DataFrame:
        frames = []
        for ent in ENTITIES:
            own = keys.where(F.col("table_name") == ent.name).select(F.col("record_id").alias("_key"), F.lit(True).alias("_gone"))
            rows = spark.table(zones.raw_table(ent.name)).select(ent.key)
            marked = rows.join(own, F.col(ent.key) == F.col("_key"), "left")
            frames.append(
                marked.agg(
                    F.count_distinct("_key").alias("purged_records"),
                    F.count("_gone").alias("purged_rows"),
                    (F.count("*") - F.count("_gone")).alias("remaining_rows"),
                ).select(F.lit(ent.name).alias("table_name"), "purged_records", "purged_rows", "remaining_rows")
            )
        return _all_together(frames)

    counts = stored(_decided(spark, counts_table, counted))
    for ent in ENTITIES:
        own = keys.where(F.col("table_name") == ent.name)
        tables = [z(ent.name) for z in (zones.raw_table, zones.staging_table, zones.production_table)]
        if ent is INVOICES:
            tables += [zones.staging_table(t) for t in CHILD_TABLES]
        flows.run_together([lambda t=t: _without(spark, t, ent.key, own) for t in tables if table_exists(spark, t)])
    _refresh_items(spark, zones)
    if table_exists(spark, zones.production_table("weekly_churn")):
        flows.refresh_churn_report(spark, zones)
    drop_table(spark, counts_table)
    drop_table(spark, keys_table)
    return counts


def _refresh_items(spark: SparkSession, zones: Zones) -> None:
    """Publish the items of the current invoices anew, where they are published: their rows name no invoice."""
    items = zones.production_table("items")
    if table_exists(spark, items):
        reload_table(production.publish_items(spark.table(zones.staging_table(INVOICES.name))), items)


def _without(spark: SparkSession, table: str, key: str, gone: DataFrame) -> None:
    keys = gone.select(F.col("record_id").alias("_key"))
    replace_table(spark.table(table).join(keys, F.col(key) == F.col("_key"), "left_anti"), table)


def _on_day(day: date) -> F.Column:
    return F.coalesce(utc_date(EXTRACTION_DATE) == F.lit(day), F.lit(False))


def batch_effect(raw: DataFrame, ent: Entity, day: date) -> DataFrame:
    """What withdrawing a day's rows from a raw table does: rows removed and left, keys lost, and keys whose current row changes."""
    rows = conform(raw, ent)
    others = [c for c in ent.columns if c not in (ent.key, EXTRACTION_DATE)]

    def current(df: DataFrame, name: str) -> DataFrame:
        latest = staging.stage_entity(df, ent).where(F.col(ent.key).isNotNull())
        return latest.select(F.col(ent.key).alias("_key"), F.struct(*others).alias(name))

    compared = current(rows, "before").join(current(rows.where(~_on_day(day)), "after"), "_key", "left")
    reverted = F.col("after").isNotNull() & ~F.col("before").eqNullSafe(F.col("after"))
    keys = compared.agg(F.count_if(F.col("after").isNull()).alias("lost_records"), F.count_if(reverted).alias("reverted_records"))
    totals = rows.agg(F.count_if(_on_day(day)).alias("removed_rows"), F.count_if(~_on_day(day)).alias("remaining_rows"))
    one = F.lit(ent.name).alias("table_name")
    return totals.select(one, "*").join(keys.select(one, "*"), "table_name").select(
        "table_name", "removed_rows", "remaining_rows", "lost_records", "reverted_records"
    )


def withdraw_batch(spark: SparkSession, zones: Zones, day: date) -> DataFrame:
    """Undo the ingest runs of one UTC day in all zones; rows without an extraction date stay.

    Staging and production are rebuilt from what is left, the invoice child
    tables from the current invoices, so none of the batch's rows stays there.
    """
    counts_table = zones.raw_table(f"withdrawal_{day:%Y%m%d}")
    raw = _raw_tables(spark, zones)
    counts = stored(_decided(spark, counts_table, lambda: _all_together([batch_effect(raw[e.name], e, day) for e in ENTITIES])))
    flows.run_together(
        [lambda t=zones.raw_table(e.name): replace_table(spark.table(t).where(~_on_day(day)), t) for e in ENTITIES]
    )
    flows.refresh_staging(spark, zones, children="replace_latest")
    flows.refresh_production(spark, zones)
    _refresh_items(spark, zones)
    flows.refresh_billing_periods(spark, zones)
    flows.refresh_churn_report(spark, zones)
    drop_table(spark, counts_table)
    return counts


def compacted_history(raw: DataFrame, ent: Entity) -> DataFrame:
    """The versions that matter: each key's first and last, and those that differ from the one before.

    Exact repeats count once and keep the name of one of their loads. Rows are compared with their neighbours across
    range partitions, so a key with very many versions is no task of its own.
    """
    others = [c for c in ent.columns if c not in (ent.key, EXTRACTION_DATE)]
    load = F.col(LOAD) if LOAD in raw.columns else F.lit(None).cast("string")
    rows = raw.groupBy(*ent.columns).agg(F.max(load).alias(LOAD))
    order = [F.col(c).asc_nulls_first() for c in (EXTRACTION_DATE, *others)]
    ordered = sequence_within_groups(rows, [ent.key], order, carry=others, last=True)
    changed = ~reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in others])
    return ordered.where((F.col(POSITION) == 1) | F.col(LAST) | changed).select(*ent.columns, LOAD)


def compact_raw_history(spark: SparkSession, zones: Zones) -> DataFrame:
    """Replace each raw table by its compacted history; returns the rows before and after.

    Current versions and the change log stay as they are.
    """
    frames = []
    for ent in ENTITIES:
        table = zones.raw_table(ent.name)
        before = spark.table(table).count()
        replace_table(compacted_history(spark.table(table), ent), table)
        frames.append((ent.name, before, spark.table(table).count()))
    return spark.createDataFrame(frames, "table_name string, rows_before bigint, rows_after bigint")
