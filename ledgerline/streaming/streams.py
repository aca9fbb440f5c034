"""Streaming jobs over appended raw rows and export lines.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``;
the default ``{"availableNow": True}`` processes everything present and
stops, which suits scheduled runs; ``{"processingTime": "1 minute"}`` keeps
the query running.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import null_unless_in, utc_date
from ledgerline.operators import latest_per_key, version_order
from ledgerline.plans import churn, flows, staging
from ledgerline.plans.incremental import merge_by_key, write_keyed_table
from ledgerline.schemas import (
    ENTITIES,
    PAYMENT_STATUSES,
    SUBSCRIPTION_PAYMENTS,
    SUBSCRIPTIONS,
    Entity,
)
from ledgerline.sources.tables import Zones, ensure_table, replace_table, table_exists

DEFAULT_TRIGGER = {"availableNow": True}
#: State in RocksDB, within a fixed share of memory, so that it may outgrow the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in ``folder`` (optionally only names
    matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``, be it one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}"
    # A stream takes a plain path for a folder; a pattern may name a file as well.
    return read_stream(spark, f"{path}[.]parquet", spark.read.parquet(f"{path}.parquet").schema)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a query that keeps its state on the executors' disks; an older checkpoint goes on as it began."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        conf.set(key, value)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


# Latest version per key, upserted into a keyed table.


def latest_versions_stream(
    stream: DataFrame,
    ent: Entity,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the latest version of each ``ent`` key in ``table``.

    A streaming aggregation keeps, per key, the greatest version (stamp
    first, NULL lowest, then the other columns), so a row arriving after a
    newer version of its key changes nothing. Each micro-batch's changed keys
    are merged into the key-bucketed table; replaying a batch merges the same
    rows again and changes nothing.
    """
    spark = stream.sparkSession
    if not table_exists(spark, table):
        write_keyed_table(spark.createDataFrame([], ent.schema), table, ent.key)
    order = version_order(stream.select(*ent.columns), ent.key, tie_break=ent.version_columns)
    newest = stream.groupBy(ent.key).agg(F.max(F.struct(*order)).alias("_newest"))
    rows = newest.select(
        *[F.col(c) if c == ent.key else F.col("_newest").getField(c).alias(c) for c in ent.columns]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, table, ent.key)

    return _start(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


# Reports over the current versions.


def current_report_stream(
    stream: DataFrame,
    ent: Entity,
    report: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``table`` at what ``report`` gives for the current version of every key.

    The versions are the state of a streaming aggregation, so a late, older
    row changes nothing. Each micro-batch replaces the report as a whole,
    counted from all current versions; a replayed one stores the same again.
    """

    def write(current: DataFrame, batch_id: int) -> None:
        replace_table(report(current), table)

    newest = latest_per_key(stream.select(*ent.columns), ent.key, tie_break=ent.version_columns)
    return _start(newest.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The report as of the last micro-batch."""
    return spark.table(table)


def weekly_churn_stream(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the weekly churn report current as subscription versions arrive.

    A newer version moves its subscription out of its old (year, week,
    status) count and into its new one; groups whose counts fall to zero but
    still hold a subscription remain.
    """

    def report(current: DataFrame) -> DataFrame:
        return churn.weekly_churn(current.withColumn("start_date", utc_date("start_date")))

    return current_report_stream(stream, SUBSCRIPTIONS, report, table, checkpoint, trigger)


def daily_payment_status_stream(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep daily payment counts by current status up to date; a pending
    payment later seen as success moves between counts."""

    def report(current: DataFrame) -> DataFrame:
        status = null_unless_in("status", PAYMENT_STATUSES)
        counts = [F.count_if(status == s).alias(s) for s in PAYMENT_STATUSES]
        dated = current.where(F.col("date").isNotNull())
        return dated.groupBy(utc_date("date").alias("day")).agg(*counts, F.count_if(status.isNull()).alias("invalid"))

    return current_report_stream(stream, SUBSCRIPTION_PAYMENTS, report, table, checkpoint, trigger)


# Append-only streams.


def invoice_items_stream(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Flatten invoice item lists into a Parquet child table as raw invoice
    rows arrive. The file sink's commit log makes each input row's elements
    appear exactly once, even after a restart."""
    items = staging.stage_invoice_items(stream.select(*[c for c in stream.columns]))
    writer = items.writeStream.format("parquet").option("path", path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def ingest_stream(
    stream: DataFrame, zones: Zones, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest export lines continuously into the raw tables, with rejects.

    Each micro-batch gets its own stamp, recorded before any write and
    strictly later than the previous batch's, and is loaded with the batch
    ingest, which skips collections already stored under that stamp. Counts
    per batch are stored by batch id, so a replayed batch neither loads nor
    counts anything twice.
    """
    stamps = zones.raw_table("ingest_stamps")
    counts_table = zones.raw_table("ingest_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_table(
            spark,
            stamps,
            T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("stamp", T.TimestampType())]),
        )
        known = spark.table(stamps)
        mine = known.where(F.col("batch_id") == batch_id).select("stamp").first()
        if mine is not None:
            stamp = mine[0]
        else:
            stamp = datetime.now(timezone.utc).replace(microsecond=0)
            last = known.select(F.max("stamp")).first()[0]
            if last is not None:
                last = last if last.tzinfo else last.replace(tzinfo=timezone.utc)
                stamp = max(stamp, last + timedelta(seconds=1))
            spark.createDataFrame([(batch_id, stamp)], known.schema).write.insertInto(stamps.replace("`", ""))
        if stamp.tzinfo is None:
            stamp = stamp.replace(tzinfo=timezone.utc)
        counts = flows.ingest_collections(spark, batch, zones, at=stamp).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        if not table_exists(spark, counts_table):
            counts.write.format("parquet").partitionBy("batch_id").saveAsTable(counts_table.replace("`", ""))
            return
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key)
        spark.conf.set(mode_key, "dynamic")
        try:
            counts.write.insertInto(counts_table.replace("`", ""), overwrite=True)
        finally:
            spark.conf.set(mode_key, previous)

    return _start(stream.writeStream.foreachBatch(process), checkpoint, trigger)


def ingest_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Loaded and rejected lines per collection over all processed batches."""
    counted = spark.table(zones.raw_table("ingest_counts")).groupBy("collection").agg(
        F.sum("loaded").cast("bigint").alias("loaded"), F.sum("rejected").cast("bigint").alias("rejected")
    )
    every = spark.createDataFrame([(e.collection,) for e in ENTITIES], "collection string")
    return every.join(counted, "collection", "full").select(
        "collection",
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


__all__ = [
    "current_report_stream",
    "daily_payment_status_stream",
    "ingest_counts",
    "ingest_stream",
    "invoice_items_stream",
    "latest_versions_stream",
    "read_report",
    "read_stream",
    "read_table_stream",
    "weekly_churn_stream",
]
