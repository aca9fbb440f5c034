"""The raw zone: every appended snapshot of every collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import BY_NAME, Entity


def entity(name: str | Entity) -> Entity:
    return name if isinstance(name, Entity) else BY_NAME[name]


def conform(df: DataFrame, ent: Entity) -> DataFrame:
    """Select the entity's columns in order and with its declared types."""
    return df.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            if f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in ent.schema.fields
        ]
    )


def read_raw(spark: SparkSession, source_dir: str, name: str | Entity) -> DataFrame:
    """Raw history of one entity stored as ``raw_<name>.parquet`` in a folder."""
    ent = entity(name)
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{ent.raw_table}.parquet")
    return conform(df, ent)


def read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The not yet ingested export: one JSON document per row, with the
    collection it came from."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/export_lines.parquet").select(
        "collection", "line"
    )
