"""Merging a new export batch into keyed tables without a full rebuild.

Keyed production tables used this way are stored partitioned by a hash
bucket of their key. A merge writes the batch rows plus the untouched rows of
the affected buckets to a scratch table, then overwrites just those bucket
partitions (dynamic partition overwrite); other buckets are not rewritten.
The batch is also appended to the raw history once per stamp, so a rerun of
the same batch changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import stamp_extraction
from ledgerline.plans import production
from ledgerline.plans.flows import REJECTS_TABLE_SCHEMA, batch_stamp, load_name, stamp_literal
from ledgerline.plans.staging import stage_entity
from ledgerline.schemas import EXTRACTION_DATE, KEY_FIELDS, SHORT_TO_LONG, SUBSCRIPTION_PAYMENTS, SUBSCRIPTIONS, Entity
from ledgerline.session import stored
from ledgerline.sources import documents
from ledgerline.sources.tables import (
    LOAD,
    Zones,
    append_once,
    drop_table,
    ensure_table,
    leftovers,
    scratch_name,
    table_exists,
)

BUCKET = "_bucket"
DEFAULT_BUCKETS = 32


def key_bucket(key: str, buckets: int) -> Column:
    """Stable hash bucket of a key; NULL keys share one bucket."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed_table(df: DataFrame, name: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace ``name`` with ``df`` stored partitioned by key bucket.

    A new table is written directly. An existing one is replaced from a
    scratch copy, fully written with the table's own column types, so a row
    that doesn't fit fails before the table is touched. The copy is dropped
    only once its rows are in the table. (Partitioned tables are not swapped by renaming: a catalog
    rename does not move partition locations everywhere.)
    """
    spark = df.sparkSession
    bucketed = df.withColumn(BUCKET, key_bucket(key, buckets))
    if not table_exists(spark, name):
        bucketed.write.format("parquet").partitionBy(BUCKET).saveAsTable(name.replace("`", ""))
        return
    finish_overwrites(spark, name)
    _overwrite(spark, name, _scratch_copy(bucketed, name, "whole"), "static")


def _scratch_copy(df: DataFrame, name: str, tag: str) -> str:
    """Write ``df`` beside ``name`` with that table's columns and types; leaves nothing behind if it fails."""
    spark = df.sparkSession
    scratch = scratch_name(name, tag)
    typed = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in spark.table(name).schema])
    try:
        typed.write.format("parquet").partitionBy(BUCKET).saveAsTable(scratch.replace("`", ""))
    except Exception:
        drop_table(spark, scratch)
        raise
    return scratch


def merge_by_key(updates: DataFrame, name: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert rows unique per ``key`` into a bucketed table.

    Keys in ``updates`` take the new row (NULL keys match each other); all
    other rows stay. Only buckets that hold an updated key are rewritten.
    """
    spark = updates.sparkSession
    finish_overwrites(spark, name)
    target = spark.table(name)
    columns = [c for c in target.columns if c != BUCKET]
    fresh = updates.select(*columns).withColumn(BUCKET, key_bucket(key, buckets))
    touched = fresh.select(BUCKET).distinct()
    new_keys = fresh.select(F.col(key).alias("_new_key"))
    kept = (
        target.join(touched, BUCKET, "left_semi")
        .join(new_keys, target[key].eqNullSafe(new_keys["_new_key"]), "left_anti")
        .select(*columns, BUCKET)
    )
    _overwrite(spark, name, _scratch_copy(kept.unionByName(fresh), name, "merge"), "dynamic")


def _overwrite(spark: SparkSession, name: str, scratch: str, mode: str) -> None:
    """Replace all rows, or with the mode "dynamic" the buckets that the scratch copy has, and drop the copy."""
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, mode)
    try:
        rows = spark.table(scratch).select(*spark.table(name).columns)
        rows.write.insertInto(name.replace("`", ""), overwrite=True)
    finally:
        spark.conf.set(mode_key, previous)
    drop_table(spark, scratch)


def finish_overwrites(spark: SparkSession, name: str) -> None:
    """Complete what an ended run began: its scratch copy was written in full before ``name`` was touched."""
    for tag, mode in (("whole", "static"), ("merge", "dynamic")):
        for scratch in leftovers(spark, name, tag):
            _overwrite(spark, name, scratch, mode)


def read_keyed_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).drop(BUCKET)


def _batch_rows(lines: DataFrame, ent: Entity, stamp: datetime) -> DataFrame:
    own = lines.where(F.col("collection") == ent.collection)
    parsed = documents.parse_export(own)
    return stamp_extraction(documents.read_documents(parsed, ent), stamp_literal(stamp))


def upsert_entity(
    spark: SparkSession,
    zones: Zones,
    lines: DataFrame,
    ent: Entity,
    at: datetime | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Append a batch's readable documents of ``ent`` to raw (once per
    stamp) and merge the latest, validated versions of their keys into production.

    Versions stamped after the batch are considered too, so a batch that
    arrives late never replaces a newer row. Earlier ones can't win and
    needn't be read.
    """
    stamp = batch_stamp(at)
    # Both are read several times below; lines are parsed and versions compared once.
    batch = stored(_batch_rows(lines, ent, stamp))
    raw_table = zones.raw_table(ent.name)
    append_once(batch, raw_table, load_name(stamp, lines.where(F.col("collection") == ent.collection)), batch.count())
    publishers = {
        SUBSCRIPTIONS.name: production.publish_subscriptions,
        SUBSCRIPTION_PAYMENTS.name: production.publish_subscription_payments,
    }
    publish = publishers.get(ent.name, lambda df: stage_entity(df, ent))
    target = zones.production_table(ent.name)
    since = spark.table(raw_table).where(F.col(EXTRACTION_DATE) >= stamp_literal(stamp))
    keys = batch.select(F.col(ent.key).alias("_batch_key")).distinct()
    versions = since.join(keys, F.col(ent.key).eqNullSafe(F.col("_batch_key")), "left_semi")
    merge_by_key(stored(publish(versions)), target, ent.key, buckets)
    return read_keyed_table(spark, target)


def upsert_subscriptions_incremental(
    spark: SparkSession, zones: Zones, lines: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Merge a batch of subscription documents into production subscriptions."""
    return upsert_entity(spark, zones, lines, SUBSCRIPTIONS, at)


def upsert_payments_incremental(
    spark: SparkSession, zones: Zones, lines: DataFrame, at: datetime | None = None
) -> DataFrame:
    """Merge a batch of payment documents into production payments."""
    return upsert_entity(spark, zones, lines, SUBSCRIPTION_PAYMENTS, at)


def _spark_type(variant_schema: str) -> str:
    """Spark type text for a merged variant schema (OBJECT becomes STRUCT)."""
    return variant_schema.replace("OBJECT<", "STRUCT<")


def append_drifting_documents(
    spark: SparkSession,
    lines: DataFrame,
    ent: Entity,
    table: str,
    rejects_table: str,
    at: datetime | None = None,
) -> DataFrame:
    """Append a collection's documents whose fields drift to a raw table.

    Fields the table already has are read with its types, under their short
    or long names as in ingest; a document whose value for such a field has
    another JSON type goes to ``rejects_table``, as do malformed lines. A
    rerun with the same ``at`` appends nothing twice. Fields the table lacks are added as new columns, typed
    by the merged type of their values in the batch; fields missing from the
    batch are NULL. Returns, per column of the resulting table, its type,
    whether the batch added it, carried it or lacked it, and the number of
    batch values it received.
    """
    stamp = batch_stamp(at)
    stored = spark.table(table).drop(LOAD).schema
    mapping = {**SHORT_TO_LONG, **KEY_FIELDS}
    reverse = {long: short for short, long in mapping.items()}
    own = lines.where(F.col("collection") == ent.collection).withColumn(
        "_doc", documents.single_value(F.col("line"))
    )
    load = load_name(stamp, own)
    is_object = F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False))
    objects = own.where(is_object)
    keys = [r[0] for r in objects.select(F.explode(F.json_object_keys("line"))).distinct().collect()]
    known_sources = {ent.source_name(f.name) if f.name in ent.columns else reverse.get(f.name, f.name) for f in stored.fields}
    new_fields = sorted(k for k in keys if k not in known_sources and mapping.get(k, k) not in stored.fieldNames())
    types = {}
    if new_fields:
        merged = objects.agg(
            *[F.schema_of_variant_agg(documents.field_value(F.col("_doc"), k)).alias(k) for k in new_fields]
        ).first()
        types = {k: _spark_type(merged[k]) for k in new_fields if merged[k] and merged[k] != "VOID"}
    conforms = F.lit(True)
    columns: list[Column] = []
    for f in stored.fields:
        source = ent.source_name(f.name) if f.name in ent.columns else reverse.get(f.name, f.name)
        value = documents.field_value(F.col("_doc"), source)
        conforms = conforms & documents.conforms(value, f.dataType)
        columns.append(documents.named_value(F.col("_doc"), source, f.name, f.dataType).alias(f.name))
    for k, dtype in types.items():
        columns.append(F.try_variant_get(F.col("_doc"), documents.json_path(k), dtype).alias(mapping.get(k, k)))
    reason = F.when(~is_object, documents.MALFORMED).when(~conforms, documents.WRONG_TYPE)
    checked = own.withColumn("_reason", reason)
    rejected = documents.rejected_documents(checked).withColumn("batch", stamp_literal(stamp))
    ensure_table(spark, rejects_table, REJECTS_TABLE_SCHEMA)
    append_once(rejected, rejects_table, load, rejected.count())
    good = checked.where("_reason is null").select(*columns)
    append_once(stamp_extraction(good, stamp_literal(stamp)), table, load, good.count())
    result = spark.table(table).drop(LOAD)
    batch_rows = result.where(F.col(EXTRACTION_DATE) == stamp_literal(stamp))
    present = batch_rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in result.columns]).first()
    added = {mapping.get(k, k) for k in types}
    summary = [
        (
            f.name,
            f.dataType.simpleString(),
            "added" if f.name in added else ("carried" if present[f.name] else "missing"),
            int(present[f.name]),
        )
        for f in result.schema.fields
    ]
    return spark.createDataFrame(
        summary, T.StructType([
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("change", T.StringType()),
            T.StructField("batch_values", T.LongType()),
        ])
    )
