"""Ordered positions over range partitions equal Spark's window results,
also when one key holds half of all rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import sequence_within_groups


def _rows(seed, n):
    rng = random.Random(seed)
    return [
        (
            "hot" if rng.random() < 0.5 else rng.choice([None, "a", "b", "c"]),
            rng.choice(["x", "y", None]),
            i,
            rng.choice([None, "p", "q"]),
            rng.randint(1, 3),
        )
        for i in range(n)
    ]


def test_matches_windows_with_a_hot_key(spark):
    df = spark.createDataFrame(_rows(3, 2000), "k string, k2 string, t long, v string, w long")
    got = sequence_within_groups(df, ["k", "k2"], [F.col("t").desc()], carry=["v", "t"], weight="w", partitions=6)
    w = Window.partitionBy("k", "k2").orderBy(F.col("t").desc())
    ref = df.select(
        "k", "k2", "t", F.sum("w").over(w).alias("p"), F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt")
    )

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    a = sorted([(r.k, r.k2, r.t, r._position, r._prev_v, r._prev_t) for r in got.collect()], key=key)
    b = sorted([(r.k, r.k2, r.t, r.p, r.pv, r.pt) for r in ref.collect()], key=key)
    assert a == b


def test_hot_key_is_spread_over_tasks(spark):
    # A thousand short rows would be merged into one task, hot key or not.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    df = spark.createDataFrame([("hot", i) for i in range(1000)] + [("cold", 1)], "k string, t long")
    got = sequence_within_groups(df, ["k"], [F.col("t").asc()], partitions=4)
    spread = got.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    spark.conf.set(merge, before)
    assert spread > 1
    assert sorted(r[0] for r in got.where(F.col("k") == "hot").select("_position").collect()) == list(range(1, 1001))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, t long")
    assert sequence_within_groups(df, ["k"], [F.col("t").asc()], carry=["t"]).count() == 0


def test_marks_the_last_row_of_each_group_across_partitions(spark):
    df = spark.createDataFrame(_rows(5, 500), "k string, k2 string, t long, v string, w long")
    got = sequence_within_groups(df, ["k"], [F.col("t").asc()], partitions=6, last=True)
    newest = {r.t for r in df.groupBy("k").agg(F.max("t").alias("t")).collect()}
    assert {r.t for r in got.where("_is_last").collect()} == newest


def test_tasks_do_not_need_the_package_installed(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setCheckpointDir({str(tmp_path / "ck")!r})
from ledgerline.operators.sequence import sequence_within_groups
from ledgerline.functions import normalize_email
df = spark.createDataFrame([("a", 1, " X@Y "), ("a", 2, None)], "k string, t long, e string")
rows = sequence_within_groups(df, ["k"], [F.col("t").asc()], carry=["t"]).collect()
emails = df.select(normalize_email("e")).collect()
print("result", sorted(r._position for r in rows), [r[0] for r in emails])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "result [1, 2] ['x@y', None]" in done.stdout, done.stderr[-2000:]
