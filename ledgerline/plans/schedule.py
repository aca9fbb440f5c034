"""Scheduled runs on standing tables.

A run goes through its steps in order. Each finished step is noted in a
journal, and each step can be repeated without harm. So a run that stopped
anywhere is started again under the same name: finished steps are passed over,
and the one that stopped is done anew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import flows
from ledgerline.schemas import ENTITIES
from ledgerline.sources.documents import read_export_sources
from ledgerline.sources.tables import Zones, ensure_table

JOURNAL = "run string, step string, finished timestamp"
COUNTS = "run string, zone string, table_name string, row_count bigint"


def zone_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """(zone, table_name, row_count) of every standing table."""
    tables = {
        "raw": {e.name: zones.raw_table(e.name) for e in ENTITIES},
        "staging": {t: zones.staging_table(t) for t in flows.STAGING_TABLES},
        "production": {t: zones.production_table(t) for t in flows.PRODUCTION_TABLES}
        | {"churn_report": zones.production_table("weekly_churn")},
    }
    counted = [flows.count_rows(spark, own).select(F.lit(zone).alias("zone"), "*") for zone, own in tables.items()]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def scheduled_run(
    spark: SparkSession, zones: Zones, run: str, sources: Mapping[str, str] | None = None, at: datetime | None = None
) -> DataFrame:
    """Ingest newly exported files, if any, refresh all zones, and return the tables' row counts after the run.

    ``sources`` names the files of each collection. Staging and production
    tables are replaced, invoice items and payments appended under the run's
    name, billing periods put into production payments, and the churn report
    stored. Calling a finished run again changes nothing and returns its counts.
    """
    journal, counts = zones.raw_table("runs"), zones.raw_table("run_counts")
    empty = spark.createDataFrame([], JOURNAL), spark.createDataFrame([], COUNTS)
    ensure_table(spark, journal, empty[0].schema)
    ensure_table(spark, counts, empty[1].schema)

    def count() -> None:
        flows.append_together({counts: zone_counts(spark, zones).withColumn("run", F.lit(run))}, run)

    steps: dict[str, Callable[[], object]] = {
        "ingest": lambda: sources and flows.ingest_collections(spark, read_export_sources(spark, sources), zones, at, delivery=run),
        "staging": lambda: flows.refresh_staging(spark, zones, run=run),
        "production": lambda: flows.refresh_production(spark, zones),
        "billing_periods": lambda: flows.refresh_billing_periods(spark, zones),
        "churn_report": lambda: flows.refresh_churn_report(spark, zones),
        "counts": count,
    }
    done = {r.step for r in spark.table(journal).where(F.col("run") == run).select("step").collect()}
    for step, work in steps.items():
        if step not in done:
            work()
            note = spark.range(1).select(F.lit(run).alias("run"), F.lit(step).alias("step"), F.current_timestamp().alias("finished"))
            note.write.insertInto(journal.replace("`", ""))
    return spark.table(counts).where(F.col("run") == run).select("run", "zone", "table_name", "row_count")
