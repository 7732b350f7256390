"""The hash tree against one built level by level.  All rows are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockflow.llm.merkle_manifest import folded, merkle_manifest, proof_digest, row_digest

DOCS = "doc_id long, text string, source string, tree string, at long, witness string, digest string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of some digests, and each one's siblings from the bottom up."""
    proofs, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            for k in range(a, min(a + 3, len(nodes))):
                for row in under[k]:
                    proofs[row] += nodes[a:k] + nodes[k + 1:a + 3]
        under = [sum(under[a:a + 3], []) for a in runs]
        nodes = [h(*nodes[a:a + 3]) for a in runs]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append((r[0], digest(r[0], r[2], r[1])))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: climb([d for _, d in sorted(trees[s])]) for s in order}
    root, joints = climb([built[s][0] for s in order])
    return sorted((i, d, built[s][0], root, h(*proof, *joint)) for s, joint in zip(order, joints)
                  for (i, d), proof in zip(sorted(trees[s]), built[s][1]))


def proven(docs, levels):
    leaves = docs.select("*", row_digest("doc_id", "source", "text").alias("leaf"))
    return merkle_manifest(leaves, "source", "doc_id", levels)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_tree_equals_one_built_by_level(spark, levels):
    rng = random.Random(levels)
    sizes = {"hot": 95, "nine": 9, "ten": 10, "one": 1, "é": 2, None: 4, "": 3, "Z": 28, "zz": 1, "y": 1, "x": 5}
    rows = [(i, rng.choice(["text\nof lines", "", None, "日本" * 50]), s, "t", 7, "w", None)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(500, "twice", "hot", None, None, None, None)] * 2 + [(500, "other", "hot", None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    got = proven(docs, levels).select("doc_id", "leaf", "subroot", "root",
                                      proof_digest(F.col("witness")).alias("proof"),
                                      folded(F.col("leaf"), F.col("witness")).alias("folded"),
                                      folded(F.sha2(F.lit("x"), 256), F.col("witness")).alias("wrong")).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows)
    assert all(r.folded == r.root != r.wrong for r in got)


def test_sole_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    row = proven(docs, 2).first()
    assert (row.leaf, row.subroot, row.root, row.witness) == (*[digest(1, None, None)] * 3, "")
    assert proven(docs.where("false"), 2).count() == 0
