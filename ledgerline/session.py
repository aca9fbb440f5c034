"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Use UTC for displayed and parsed wall-clock times.

    Dates are computed as UTC days explicitly, but timestamps shown to users
    and literal times in jobs should read the same everywhere.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and per-run tables.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).
    Only a local-mode session without one gets a private temporary folder;
    on a cluster the setting is required, because executors must all see it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir()


_place: ContextVar[str | None] = ContextVar("place", default=None)
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage with files that survive the loss of executors, and
    lets several later steps read the result without computing it again. Its
    size is known from then on, so that Spark broadcasts it only if it is
    small. What Spark shuffled for it is deleted at once; else that would fill
    the disks until the driver collects its garbage. The files stay in the
    shared folder like any checkpoint, unless ``settled`` deletes them.
    """
    spark = df.sparkSession
    path = f"{_place.get() or shared_dir(spark)}/{uuid.uuid4()}"
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``, without the tables that it stored on the way.

    Those go into a folder of their own, which is deleted once the result is
    written, or if ``build`` fails. Nothing else that ``build`` leaves may read them.
    """
    folder = f"{_place.get() or shared_dir(spark)}/{uuid.uuid4()}"
    outer = _place.set(folder)
    try:
        try:
            result = build()
        finally:
            _place.reset(outer)
        return stored(result)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def build_session(app_name: str = "ledgerline", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions towards 128 MB and
    splits skewed join partitions, and scans read splits of at most 128 MB.
    The shuffle width (``spark.sql.shuffle.partitions``) is left to the
    deployment: set it generously for the cluster, since adaptive execution
    can coalesce small partitions but never splits large ones, and it also
    fixes the state partitions of a streaming query at its first start. The
    Spark UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())
