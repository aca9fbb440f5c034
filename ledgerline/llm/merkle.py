"""A hash tree over all rows of a dataset, which proves for each row that it is unchanged.

Rows form one tree for each group (say, each source), and the groups' roots
form a last one above them. A row's proof is what stands beside it and its
ancestors: whoever has a row, its proof and the root can check the row alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_side
from ledgerline.operators.sequence import POSITION, sequence_within_groups
from ledgerline.session import stored

#: Hashes left and right of a node, from its level up to the root.
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The sha256 of a row, in hex: each value as its length in UTF-8 bytes, a colon and its text; "-" for null.

    The lengths keep ("ab", "c") and ("a", "bc") apart.
    """

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to; it is the dataset's root if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The sha256 of all hashes in a proof, from the leaf's level up, each level left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _sibling(place: Column, shift: int, arity: int) -> Column:
    """Where the sibling stands that is ``shift`` slots on, counted around the run of ``arity`` nodes."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1))
    slot = place % arity
    return place - slot + (slot + shift) % arity


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Join each node with those of its run, found by their computed places, and keep what is ``before`` and ``after``."""
    joined = nodes
    for shift in range(1, arity):
        others = nodes.select(F.col("tree").alias("__tree"), F.col("place").alias("__place"), F.col("digest").alias(f"__{shift}"))
        same = F.col("tree").eqNullSafe(F.col("__tree")) & (_sibling(F.col("place"), shift, arity) == F.col("__place"))
        joined = joined.join(others, same, "left").drop("__tree", "__place")
    # Shifts run around the run: the last ``slot`` of them lead to the nodes before this one.
    slot = (F.col("place") % arity).cast("int")
    around = F.array(*(f"__{shift}" for shift in range(1, arity)))
    return joined.select(
        *nodes.columns,
        F.array_join(F.slice(around, arity - slot, slot), "").alias("before"),
        F.array_join(F.slice(around, F.lit(1), arity - 1 - slot), "").alias("after"),
    )


def _grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build all trees of ``leaves`` (tree, place, size, digest, row) at once.

    ``place`` counts a tree's nodes from 0 and ``size`` is how many there are.
    Returns the leaves (tree, digest, row, proof) and the roots (tree, digest).
    Every level is a third of the one below, or what ``arity`` makes of it, and
    is written before the next is built from the first node of each run.
    """
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels, roots = [], []
    nodes = leaves
    while most > 1:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        levels.append(stored(_with_siblings(nodes if not levels else nodes.where("size > 1"), arity)))
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("place") % arity == 0)).select(
            "tree",
            F.expr(f"place div {arity}").alias("place"),
            F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            F.sha2(F.concat("digest", "before", "after"), 256).alias("digest"),
        )
        most = -(-most // arity)
    top = nodes.where("size = 1").select("tree", "digest")
    for root in roots:
        top = top.unionByName(root)
    if not levels:
        return leaves.select("tree", "digest", "row", F.array().cast(PROOF).alias("proof")), top

    # Proofs grow downwards, so that each long one is copied only to the few nodes below it.
    proofs = None
    for level in reversed(levels):
        own = F.array(F.struct("before", "after"))
        if proofs is None:
            level = level.withColumn("proof", F.when(F.col("size") > 1, own).otherwise(F.array().cast(PROOF)))
        else:
            above = proofs.select(F.col("tree").alias("__tree"), F.col("place").alias("__place"), F.col("proof").alias("__above"))
            parent = F.col("tree").eqNullSafe(F.col("__tree")) & (F.expr(f"place div {arity}") == F.col("__place"))
            rest = F.coalesce("__above", F.array().cast(PROOF))
            level = level.join(above, parent & (F.col("size") > 1), "left").withColumn(
                "proof", F.when(F.col("size") > 1, F.concat(own, rest)).otherwise(F.array().cast(PROOF))
            )
        proofs = level
    return proofs.select("tree", "digest", "row", "proof"), top


def merkle_manifest(rows: DataFrame, group: str = "source", order: Sequence[str] = ("doc_id",), arity: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a hex digest in the column ``leaf``.

    The leaves of each ``group`` stand in the given order, nulls first and
    equal ones by digest. Every ``arity`` consecutive nodes, fewer at the end,
    become the sha256 of their joined hex digests, until one is left: the
    group's ``subroot``; a lone leaf is its own. The subroots, in the order of
    their groups with null first, give ``root`` in the same way. Rows without
    a leaf take no part and are left out. All other columns stay; columns of
    the added names are replaced. Repeated rows are leaves of their own. An
    empty table gives an empty one.
    """
    kept = rows.drop("subroot", "root", "proof")
    names = [f"__order{i}" for i in range(len(order))]
    leaves = kept.where(F.col("leaf").isNotNull()).select(
        F.col(group).alias("tree"), F.col("leaf").alias("digest"), *(F.col(c).alias(n) for c, n in zip(order, names)), F.struct("*").alias("row")
    )
    below, subroots = _grow(_placed(leaves, names), arity)
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("__group"), "digest", F.struct(F.col("tree").alias("group")).alias("row"))
    above, root = _grow(_placed(tops, ["__group"]), arity)
    groups = stored(
        above.join(F.broadcast(root.select("tree", F.col("digest").alias("root"))), "tree").select(
            F.col("row.group").alias("__group"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("__above")
        )
    )
    joined = below.join(small_side(groups), F.col("tree").eqNullSafe(F.col("__group")))
    return joined.select("row.*", "subroot", "root", F.concat("proof", "__above").alias("proof"))


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number each tree's leaves from 0 and add their count; large trees are numbered by several tasks."""
    by = [F.col(c).asc_nulls_first() for c in [*order, "digest"]]
    placed = stored(
        sequence_within_groups(leaves, ["tree"], by).select("tree", (F.col(POSITION) - 1).alias("place"), "digest", "row")
    )
    sizes = stored(placed.groupBy(F.col("tree").alias("__tree")).agg(F.count("*").alias("size")))
    return placed.join(small_side(sizes), F.col("tree").eqNullSafe(F.col("__tree"))).select("tree", "place", "size", "digest", "row")
