import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, arity):
    """(root, the hashes beside each leaf and its ancestors) in plain Python."""
    level, beside, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // arity * arity
            beside[i] += [h for j, h in enumerate(level[first : first + arity], first) if j != place]
        level = [sha("".join(level[i : i + arity])) for i in range(0, len(level), arity)]
        at = [place // arity for place in at]
    return level[0], beside


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_same_tree_as_plain_python(spark, arity):
    rows = [(i * 7 % 101, "big", f"text {i}", "x") for i in range(100)]
    rows += [(i, s, "é", "x") for s, n in (("é", 1), ("b", 4), (None, 10), ("", 3)) for i in range(n)]
    rows += [(None, "b", None, "x"), (2, "b", "é", "x"), (2, "b", "other", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, __place string")
    leaves = df.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    got = merkle_manifest(leaves, arity=arity).withColumns(
        {"digest": proof_digest(F.col("proof")), "folded": folded_root(F.col("leaf"), F.col("proof")), "wrong": folded_root(F.lit(sha("")), F.col("proof"))}
    )
    assert got.columns[:5] == leaves.columns

    def framed(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    def key(row):
        return (row[1] is not None, (row[1] or "").encode())

    want, roots = [], []
    for _, own in groupby(sorted(rows, key=key), key):
        own = sorted(((r[0] is not None, r[0] or 0, sha(framed(r[0]) + framed(r[2])), r[1]) for r in own))
        root, beside = tree([r[2] for r in own], arity)
        roots.append(root)
        want.append((own, root, beside))
    top, above = tree(roots, arity)
    expected = sorted(
        (str(source), leaf, root, top, sha("".join(beside + upper)))
        for (own, root, all_beside), upper in zip(want, above)
        for (_, _, leaf, source), beside in zip(own, all_beside)
    )
    found = got.collect()
    assert sorted((str(r.source), r.leaf, r.subroot, r.root, r.digest) for r in found) == expected
    assert all(r.folded == r.root != r.wrong for r in found)


def test_single_and_missing_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "doc_id bigint, source string, leaf string")
    (only,) = merkle_manifest(df).collect()
    assert (only.subroot, only.root, only.proof) == ("a", "a", [])
    assert merkle_manifest(df.where("false")).count() == 0
