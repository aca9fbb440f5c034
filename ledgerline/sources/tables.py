"""Zone tables in the Spark catalog, written so readers never see a gap.

A zone (raw, staging, production) is a catalog database. Tables are Parquet.
Replacing a table writes the new one in full under a scratch name and only
then swaps names, so a failed job leaves the old table readable, and a job may
replace the very table it reads. The two renames are not atomic together:
one writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How new tables are compressed, with all that is appended to them later.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Zones:
    """Names of the three zone databases."""

    raw: str
    staging: str
    production: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, prefix: str) -> Zones:
        """Create (if absent) the three zone databases under ``root``."""
        zones = cls(f"{prefix}_raw", f"{prefix}_staging", f"{prefix}_production")
        for zone, db in (("raw", zones.raw), ("staging", zones.staging), ("production", zones.production)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root.rstrip('/')}/{zone}'")
        return zones

    def raw_table(self, name: str) -> str:
        return f"`{self.raw}`.`{name}`"

    def staging_table(self, name: str) -> str:
        return f"`{self.staging}`.`{name}`"

    def production_table(self, name: str) -> str:
        return f"`{self.production}`.`{name}`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def scratch_name(name: str, tag: str) -> str:
    """A name beside ``name``; later ones sort behind earlier ones."""
    db, table = name.replace("`", "").split(".", 1)
    return f"`{db}`.`{table}__{tag}_{time.time_ns():020d}_{uuid.uuid4().hex[:6]}`"


def leftovers(spark: SparkSession, name: str, tag: str) -> list[str]:
    """Scratch tables of ``name`` that interrupted replacements left, the oldest first."""
    db, table = name.replace("`", "").split(".", 1)
    found = spark.sql(f"SHOW TABLES IN `{db}` LIKE '{table}__{tag}_*'").collect()
    return [f"`{db}`.`{x}`" for x in sorted(r.tableName for r in found)]


def _bare(name: str) -> str:
    return name.replace("`", "").split(".", 1)[1]


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def ensure_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty Parquet table unless one exists; never alters one."""
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.format("parquet").option("compression", COMPRESSION).saveAsTable(name.replace("`", ""))


def restore_table(spark: SparkSession, name: str) -> None:
    """Undo a replacement that ended after the old table was renamed aside."""
    if table_exists(spark, name):
        return
    aside = leftovers(spark, name, "old")
    if aside:
        spark.sql(f"ALTER TABLE {aside[-1]} RENAME TO {_qualified_target(name)}")


def replace_table(df: DataFrame, name: str) -> None:
    """Give ``name`` the rows and schema of ``df``.

    The new table is written in full under a scratch name first. If that
    fails, the scratch table is dropped, the error propagates and the old
    table is untouched. Otherwise the old table is renamed aside, the new one
    renamed in, and the old one dropped. If the second rename fails, the old
    table gets its name back; if a run ended between the two, the next call
    does that first. Scratch tables that ended runs left are dropped at the end.
    """
    spark = df.sparkSession
    restore_table(spark, name)
    fresh = scratch_name(name, "new")
    try:
        df.write.format("parquet").option("compression", COMPRESSION).saveAsTable(fresh.replace("`", ""))
    except Exception:
        drop_table(spark, fresh)
        raise
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {_qualified_target(scratch_name(name, 'old'))}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {_qualified_target(name)}")
    except Exception:
        restore_table(spark, name)
        drop_table(spark, fresh)
        raise
    for left in leftovers(spark, name, "old") + leftovers(spark, name, "new"):
        drop_table(spark, left)


def _qualified_target(name: str) -> str:
    db, table = name.replace("`", "").split(".", 1)
    return f"`{db}`.`{table}`"


def _aligned(df: DataFrame, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name; others become NULL."""
    wanted = set(columns) if columns is not None else set(df.columns)
    return df.select(
        *[
            F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
            if f.name in wanted and f.name in df.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def reload_table(df: DataFrame, name: str) -> None:
    """Delete every row and insert new ones, keeping the table's schema.

    Values are matched to the existing columns by name; absent columns become
    NULL. The swap is the same safe replacement as ``replace_table``.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema if table_exists(spark, name) else df.schema
    replace_table(_aligned(df, schema), name)


def insert_columns(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> None:
    """Insert rows into the listed columns of an existing table (all of
    ``df``'s by default); unlisted columns become NULL. Only whole tasks are
    committed, so a failed job inserts nothing."""
    spark = df.sparkSession
    target = spark.table(name).schema
    _aligned(df, target, columns).write.insertInto(name.replace("`", ""))


class SchemaConflict(ValueError):
    """An appended column has a different type than the stored one."""


def append_table(df: DataFrame, name: str) -> None:
    """Append a snapshot, keeping all earlier rows.

    Creates the table on first use. Columns match by name: new columns are
    added to the table (earlier rows read NULL), missing ones are filled with
    NULL, and a type conflict raises ``SchemaConflict`` before anything is
    written.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.write.format("parquet").option("compression", COMPRESSION).saveAsTable(name.replace("`", ""))
        return
    stored = {f.name: f.dataType for f in spark.table(name).schema.fields}
    conflicts = [
        f.name for f in df.schema.fields if f.name in stored and stored[f.name] != f.dataType
        and not isinstance(f.dataType, T.NullType)
    ]
    if conflicts:
        raise SchemaConflict(f"type conflict appending to {name}: {', '.join(conflicts)}")
    added = [f for f in df.schema.fields if f.name not in stored and not isinstance(f.dataType, T.NullType)]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    schema = spark.table(name).schema
    _aligned(df, schema).write.insertInto(name.replace("`", ""))


#: Names the run or delivery that a row of an appended table came with; null where none was noted.
LOAD = "_load"


def withdraw_load(spark: SparkSession, name: str, load: str) -> None:
    """Take out the rows that came with ``load``, if there are any."""
    if table_exists(spark, name) and LOAD in spark.table(name).columns:
        own = F.col(LOAD).eqNullSafe(F.lit(load))
        if spark.table(name).where(own).limit(1).count():
            replace_table(spark.table(name).where(~own), name)


def append_once(df: DataFrame, name: str, load: str, rows: int) -> None:
    """Append the ``rows`` of a load, unless they are all there.

    A part of them, left by a stopped run, is replaced. Rows of other loads
    are never touched.
    """
    spark = df.sparkSession
    stored = 0
    if table_exists(spark, name) and LOAD in spark.table(name).columns:
        stored = spark.table(name).where(F.col(LOAD) == load).count()
    if stored != rows:
        withdraw_load(spark, name, load)
        append_table(df.withColumn(LOAD, F.lit(load)), name)
