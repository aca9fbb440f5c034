"""Table writes: appends by name, inserts, reloads and safe replaces."""

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.tables import (
    SchemaConflict,
    append_table,
    drop_table,
    ensure_table,
    insert_columns,
    reload_table,
    replace_table,
    table_exists,
)


def test_append_aligns_by_name_and_adds_columns(spark, zones):
    name = zones.raw_table("t")
    append_table(spark.createDataFrame([(1, "a")], "x int, y string"), name)
    append_table(spark.createDataFrame([("b", 2)], "y string, x int"), name)
    append_table(spark.createDataFrame([(3, "c", 1.5)], "x int, y string, z double"), name)
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [(1, "a", None), (2, "b", None), (3, "c", 1.5)]
    with pytest.raises(SchemaConflict):
        append_table(spark.createDataFrame([("oops",)], "x string"), name)
    assert spark.table(name).count() == 3


def test_insert_subset_and_ensure(spark, zones):
    name = zones.staging_table("t")
    schema = spark.createDataFrame([], "a int, b string, c double").schema
    ensure_table(spark, name, schema)
    ensure_table(spark, name, spark.createDataFrame([], "other int").schema)
    assert spark.table(name).columns == ["a", "b", "c"]
    insert_columns(spark.createDataFrame([(1, "x")], "a int, b string"), name, ["a"])
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, None, None)]


def test_replace_from_same_table_and_reload(spark, zones):
    name = zones.production_table("t")
    replace_table(spark.createDataFrame([(1,), (2,)], "a int"), name)
    replace_table(spark.table(name).select((F.col("a") * 10).alias("a"), F.lit("new").alias("b")), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(10, "new"), (20, "new")]
    leftovers = [t.name for t in spark.catalog.listTables(zones.production) if "__" in t.name]
    assert leftovers == []
    reload_table(spark.createDataFrame([("z", 5)], "b string, a long"), name)
    assert spark.table(name).schema.simpleString() == "struct<a:int,b:string>"
    assert [tuple(r) for r in spark.table(name).collect()] == [(5, "z")]


def test_failed_job_keeps_old_rows(spark, zones):
    name = zones.production_table("t")
    replace_table(spark.createDataFrame([(1,)], "a int"), name)
    failing = spark.createDataFrame([("x",)], "a string").select(F.col("a").cast("int").alias("a"))
    with pytest.raises(Exception):
        replace_table(failing, name)
    with pytest.raises(Exception):
        reload_table(failing, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1,)]
    drop_table(spark, name)
    assert not table_exists(spark, name)


def test_tables_stay_compressed_as_they_were_created(spark, zones):
    name = zones.staging_table("packed")
    replace_table(spark.range(3).toDF("a"), name)
    append_table(spark.range(2).toDF("a"), name)
    files = spark.table(name).inputFiles()
    assert len(files) > 1 and all(f.endswith(".zstd.parquet") for f in files)
    assert spark.table(name).count() == 5
