"""A second chance for rejected export lines whose fault is only one of form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import stamp_extraction
from ledgerline.plans import flows
from ledgerline.schemas import ENTITIES, Entity
from ledgerline.session import stored
from ledgerline.sources.documents import document_columns, mended_records, single_value
from ledgerline.sources.tables import LOAD, Zones, append_table, replace_table

COUNTS = ["rejected", "mended", "loaded_records", "still_rejected"]


def _with_records(rejects: DataFrame) -> dict[str, DataFrame]:
    """Each known collection's rejects with their mended ``_records``, NULL where a line can't be mended."""
    doc = single_value(F.col("record"))
    return {e.name: rejects.where(F.col("stage") == e.collection).withColumn("_records", mended_records(doc, e)) for e in ENTITIES}


def _land(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append mended records, but for loads that the table holds in full; parts of a load are replaced."""
    wanted = rows.groupBy(F.col(LOAD).alias("_name")).agg(F.count("*").alias("_wanted"))
    raw = spark.table(table)
    if LOAD not in raw.columns:
        raw = raw.withColumn(LOAD, F.lit(None).cast("string"))
    held = raw.groupBy(LOAD).agg(F.count("*").alias("_held"))
    loads = stored(wanted.join(held, F.col("_name") == F.col(LOAD), "left").select("_name", "_wanted", "_held"))
    open_loads = loads.where("_held is null or _held != _wanted").select("_name")
    if open_loads.isEmpty():
        return
    named = F.col(LOAD) == F.col("_name")
    if not loads.where("_held != _wanted").isEmpty():
        replace_table(raw.join(open_loads, named, "left_anti"), table)
    append_table(rows.join(open_loads, named, "left_semi"), table)


def replay_rejected_lines(spark: SparkSession, zones: Zones) -> DataFrame:
    """Mend what can be mended of the stored rejects, load it, and take it out of the rejects.

    A line that lists several objects gives a record for each, and quoted
    numbers become numbers. If all records of a line can then be read, they are
    appended to their raw table with the stamp of the batch that brought the
    line, so that they never replace newer versions; else the whole line stays
    rejected. Mended records carry a name made from their delivery's. So a
    replay that was stopped, or is repeated after the same delivery was
    ingested again, loads nothing twice. Returns counts per collection.
    """
    table = zones.raw_table("rejects")
    rejects = spark.table(table)
    parts = _with_records(rejects)
    size = F.coalesce(F.size("_records"), F.lit(0))
    mended = F.col("_records").isNotNull()
    known = [e.collection for e in ENTITIES]
    others = rejects.where(F.col("stage").isNull() | ~F.col("stage").isin(known))
    judged = others.select("stage", F.lit(False).alias("mended"), F.lit(0).alias("records"))
    for part in parts.values():
        judged = judged.unionByName(part.select("stage", mended.alias("mended"), F.when(mended, size).otherwise(0).alias("records")))
    counts = stored(
        judged.groupBy(F.col("stage").alias("collection")).agg(
            F.count("*").alias("rejected"),
            F.count_if("mended").alias("mended"),
            F.sum("records").alias("loaded_records"),
            F.count_if(~F.col("mended")).alias("still_rejected"),
        )
    )

    def land(ent: Entity) -> None:
        found = parts[ent.name].where(mended).select("batch", F.concat(LOAD, F.lit(" mended")).alias(LOAD), F.explode("_records").alias("_doc"))
        records = found.select(*document_columns(F.col("_doc"), ent), "batch", LOAD)
        _land(spark, zones.raw_table(ent.name), stamp_extraction(records, F.col("batch")).drop("batch"))

    if counts.where("mended > 0").isEmpty():
        return counts
    flows.run_together([lambda ent=ent: land(ent) for ent in ENTITIES])
    left = others
    for part in parts.values():
        left = left.unionByName(part.where(~mended).drop("_records"))
    replace_table(left, table)
    return counts
