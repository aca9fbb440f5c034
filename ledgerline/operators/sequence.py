"""Ordered positions and previous rows within groups, without one task per group.

A window partitioned by key sends every row of a key to one task, so a key
holding a large share of the rows serialises the job. Here the rows are range
partitioned on (key, order) first, and windows run per (partition, key), which
spreads a large key over several tasks. Only the first and the last key of a
range partition can go on in another one. Their totals and last rows, at most
two for each partition, are added up in a small table of their own and joined
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

POSITION = "_position"
LAST = "_is_last"


def sequence_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str] = (),
    weight: str | None = None,
    partitions: int | None = None,
    sums: Sequence[str] = (),
    last: bool = False,
) -> DataFrame:
    """Add, for each row, the running total of ``weight`` (1 per row by
    default) over its key group in ``order`` as ``_position``, and for each
    column in ``carry`` the value on the previous row of the group as
    ``_prev_<column>`` (NULL on a group's first row). Each column in ``sums``,
    a decimal or whole number, gives its running total as ``_sum_<column>``.
    ``last`` adds whether a row is its group's last, as ``_is_last``. NULL keys form one
    group. ``order`` must be a total order within a group for positions to
    be deterministic. ``partitions`` fixes the number of range partitions;
    by default adaptive execution chooses it from the data size.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    local = Window.partitionBy("_part", *keys).orderBy(*order)
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {f"_sum_{c}": F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far) for c in sums}
    step = F.coalesce(F.col(weight).cast("bigint"), F.lit(0)) if weight else F.lit(1)
    total = F.sum(step).over(so_far)
    numbered = stored(
        ranged.withColumn("_part", F.spark_partition_id()).select(
            "*",
            total.cast("bigint").alias(POSITION),
            F.lag(F.lit(True), 1, False).over(local).alias("_follows"),
            F.lead(F.lit(False), 1, True).over(local).alias("_last"),
            *[F.lag(c).over(local).alias(f"_prev_{c}") for c in carry],
            *[total.alias(name) for name, total in running.items()],
        )
    )

    group = F.struct(*keys)
    ends = numbered.where("_last").select(
        "_part", F.struct(group.alias("key"), F.col(POSITION).alias("total"), F.struct(F.lit(0), *carry).alias("row"), *running).alias("end")
    )
    outer = ends.groupBy("_part").agg(F.array_distinct(F.array(F.min("end"), F.max("end"))).alias("ends"))
    earlier = Window.partitionBy("key").orderBy("_edge")
    edges = stored(
        outer.select(F.col("_part").alias("_edge"), F.inline("ends"))
        .select(
            "_edge",
            F.col("key").alias("_key"),
            F.sum("total").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
            F.lag("row").over(earlier).alias("_row"),
            F.lead(F.lit(True), 1, False).over(earlier).alias("_goes_on"),
            *[F.sum(name).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_before{name}") for name in running],
        )
        .where("_before is not null or _goes_on" if last else "_before is not null")
    )
    joined = numbered.join(edges, (F.col("_part") == F.col("_edge")) & (group == F.col("_key")), "left")
    return joined.select(
        *df.columns,
        (F.col(POSITION) + F.coalesce("_before", F.lit(0))).alias(POSITION),
        *[F.when(F.col("_follows"), F.col(f"_prev_{c}")).otherwise(F.col("_row")[c]).alias(f"_prev_{c}") for c in carry],
        *[(F.col(name) + F.coalesce(f"_before{name}", F.lit(0))).alias(name) for name in running],
        *([(F.col("_last") & ~F.coalesce("_goes_on", F.lit(False))).alias(LAST)] if last else []),
    )
