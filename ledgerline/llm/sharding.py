"""Assignment of documents to output shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together, on average.
BUCKET_ROWS = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: with one more shard, a key stays or goes to the new one."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    place = np.zeros(len(state), np.int64)
    while (moving := place < shards).any():
        shard[moving] = place[moving]
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        jump = (shard + 1) * (float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1))
        place = np.where(moving, np.minimum(jump, shards).astype(np.int64), place)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; the key alone and the shard count decide."""

    @F.pandas_udf("int")
    def jumped(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return jumped(F.xxhash64(key))


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every document a shard, its place there, and its shard if there were one more.

    ``size`` is the text's UTF-8 length plus 1 for a separator (1 for a null
    text). ``slot`` numbers each shard's documents from 0 without gaps, in the
    order of a hash and then doc_id. Rows are numbered within buckets of about
    ``BUCKET_ROWS`` that start where the buckets before them end, so no task
    holds a whole shard. Rows with a null doc_id count as one key; repeated
    rows get slots of their own. Other columns are ignored.
    """
    buckets = max(1, documents.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.lit(buckets))
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        bucket.alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        documents.select(shard_of(F.col("doc_id"), shards).alias("shard"), bucket.alias("bucket"))
        .groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begins"))
    )
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("number", F.row_number().over(within))
        .join(starts, ["shard", "bucket"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("begins") + F.col("number") - 1).cast("long").alias("slot"),
            "grown_shard",
        )
    )
