"""Answers to data access requests: everything that is stored about an account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import latest_per_key
from ledgerline.plans import flows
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
from ledgerline.sources.tables import Zones, replace_table

#: The account that a stored record belongs to.
ACCOUNT = "account_id"


def current_references(raw: DataFrame, ent: Entity, reference: str) -> DataFrame:
    """(record_id, reference) of the current version of every non-NULL key.

    Versions are compared column by column, so the newest one also has the
    greatest values up to ``reference``. Columns after it, such as an
    invoice's lists, can't change the result and aren't shuffled.
    """
    compared = ent.version_columns[: ent.version_columns.index(reference) + 1]
    versions = raw.where(F.col(ent.key).isNotNull()).select(ent.key, EXTRACTION_DATE, *compared)
    current = latest_per_key(versions, ent.key, tie_break=compared)
    return current.select(F.col(ent.key).alias("record_id"), F.col(reference).alias("_reference"))


def account_records(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each raw table, (record_id, account_id) of the records that belong to a user's account.

    A company belongs to its current owner, a subscription or invoice to its
    current company's account, a payment to its current subscription's. So a
    record has one account at most; those that lead to none are left out.
    """

    def owned(ent: Entity, reference: str, owners: DataFrame) -> DataFrame:
        own = owners.select(F.col("record_id").alias("_owner"), ACCOUNT)
        found = current_references(raw[ent.name], ent, reference)
        return stored(found.join(own, F.col("_reference") == F.col("_owner")).select("record_id", ACCOUNT))

    key = F.col(USERS.key)
    users = stored(raw[USERS.name].where(key.isNotNull()).select(key.alias("record_id"), key.alias(ACCOUNT)).distinct())
    companies = owned(COMPANIES, "owner", users)
    subscriptions = owned(SUBSCRIPTIONS, "company_id", companies)
    return {
        USERS.name: users,
        COMPANIES.name: companies,
        SUBSCRIPTIONS.name: subscriptions,
        SUBSCRIPTION_PAYMENTS.name: owned(SUBSCRIPTION_PAYMENTS, "subscription_id", subscriptions),
        INVOICES.name: owned(INVOICES, "company_id", companies),
    }


def export_table(zones: Zones, ent: Entity) -> str:
    return zones.production_table(f"account_export_{ent.name}")


def account_data_export(spark: SparkSession, zones: Zones) -> DataFrame:
    """Store every distinct version of each account's records, and list the records.

    There is one table per collection with all its columns and the account,
    sorted by account, so that reading one account's rows skips most files. A
    repeated run replaces the tables. Returns (user_id, table_name, record_id,
    versions), counted from what was stored.
    """
    raw = {e.name: conform(spark.table(zones.raw_table(e.name)), e) for e in ENTITIES}
    owners = account_records(raw)

    def hand_over(ent: Entity) -> None:
        own = owners[ent.name].withColumnRenamed("record_id", "_record")
        rows = raw[ent.name].distinct().join(own, F.col(ent.key) == F.col("_record")).drop("_record")
        replace_table(rows.repartitionByRange(ACCOUNT, ent.key).sortWithinPartitions(ACCOUNT, ent.key), export_table(zones, ent))

    flows.run_together([lambda ent=ent: hand_over(ent) for ent in ENTITIES])
    listed = [
        spark.table(export_table(zones, ent))
        .groupBy(F.col(ACCOUNT).alias("user_id"), F.lit(ent.name).alias("table_name"), F.col(ent.key).alias("record_id"))
        .agg(F.count("*").alias("versions"))
        for ent in ENTITIES
    ]
    return reduce(DataFrame.unionByName, listed)
