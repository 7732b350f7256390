"""A manifest that proves each row of a dataset against one root digest.

The rows of each source are the leaves of a hash tree, and the roots of the sources those of
one more tree.  A row's witness names the neighbours that its digest meets on the way up, so
anyone who holds the row, its witness and the root can check the row without the dataset.

Rows are appended in order.  A row starts with an empty witness in an open subtree; as soon as
the siblings of a subtree are complete, they are added to the witnesses of everything below
it.  Blocks of aligned rows are built this way side by side, and the root of a block is then a
row to append to the tree above it, whose witness extends those of the block.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.ordinals import ordinal_within
from stockflow.storage import broadcast_if_small, persist, read_table

#: Nodes that share a parent.
FAN = 3
#: Levels that one task builds at once; a block has up to FAN ** BLOCK_LEVELS rows.
BLOCK_LEVELS = 7
NODE = "tree bigint, at bigint, n bigint, digest string"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows run together."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def levels_above(n: int, most: int) -> int:
    """Levels from ``n`` nodes up to a single one, or ``most`` if there are more."""
    return next((k for k in range(most) if FAN ** k >= n), most)


def build_subtree(digests: list[str], levels: int) -> tuple[str, list[str]]:
    """Append digests one by one; return the root after ``levels`` and each digest's witness.

    A witness has a part for every level, ``left.right``: the siblings on either side.
    """
    waiting = [[] for _ in range(levels + 1)]  # complete subtrees of each height, without a parent yet
    witnesses = [[] for _ in digests]

    def join(level: int) -> None:
        siblings, waiting[level] = waiting[level], []
        names = [digest for digest, _ in siblings]
        for k, (_, below) in enumerate(siblings):
            part = "".join(names[:k]) + "." + "".join(names[k + 1:])
            for row in below:
                witnesses[row].append(part)
        rows = [row for _, below in siblings for row in below]
        waiting[level + 1].append((sha256("".join(names).encode()).hexdigest(), rows))

    for row, digest in enumerate(digests):
        waiting[0].append((digest, [row]))
        level = 0
        while level < levels and len(waiting[level]) == FAN:
            join(level)
            level += 1
    for level in range(levels):  # no more siblings will come
        if waiting[level]:
            join(level)
    return waiting[levels][0][0], [" ".join(w) for w in witnesses]


def proof_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, from the row upwards."""
    return F.sha2(F.translate(witness, ". ", ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest leads to with a witness."""
    parts = F.filter(F.split(witness, " "), lambda p: p != "")
    return F.aggregate(parts, leaf, lambda digest, p: F.sha2(
        F.concat(F.substring_index(p, ".", 1), digest, F.substring_index(p, ".", -1)), 256))


def _block(levels: int) -> Column:
    return F.floor(F.col("at") / FAN ** levels).alias("block")


def _layers(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, and so on, until each tree has one node."""
    def root(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        n = int(block["n"].iloc[0])
        digest, _ = build_subtree(block["digest"].tolist(), levels_above(n, levels))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["at"].iloc[0] // FAN ** levels,
                             "n": -(-n // FAN ** levels), "digest": digest})

    layers = [nodes]
    while most > 1:
        blocks = layers[-1].select("tree", "at", "n", "digest").groupBy("tree", _block(levels))
        layers.append(persist(nodes.sparkSession, blocks.applyInPandas(root, NODE), "hash-tree-blocks"))
        most = -(-most // FAN ** levels)
    return layers


def _witnessed(nodes: DataFrame, above: DataFrame, levels: int, keep: list[str]) -> DataFrame:
    """``keep`` columns of the nodes and their ``witness``, extended by that of their block in ``above``."""
    def extend(rows: pa.Table) -> pa.Table:
        is_node = rows["digest"].is_valid()
        rest = rows.filter(pc.invert(is_node))["witness"][0].as_py()
        block = rows.filter(is_node).sort_by("at")
        _, own = build_subtree(block["digest"].to_pylist(), levels_above(block["n"][0].as_py(), levels))
        return block.select(keep).append_column("witness", pa.array([f"{w} {rest}".strip() for w in own]))

    kinds = [f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in keep]
    blocks = nodes.select("tree", "at", "n", "digest", *[c for c in keep if c not in NODE.split()], _block(levels))
    # The row above joins its block as one more row, without a digest.
    above = above.select("tree", F.col("at").cast("bigint").alias("block"), "witness")
    return (blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
            .applyInArrow(extend, ", ".join([*kinds, "witness string"])))


def _down(layers: list[DataFrame], roots: DataFrame, levels: int, keep: list[str]) -> DataFrame:
    """Witnesses of the first layer's nodes, from those of the trees' ``roots`` (tree, at, witness)."""
    for nodes in layers[:0:-1]:
        if nodes is not layers[-1]:
            roots = persist(nodes.sparkSession, _witnessed(nodes, roots, levels, ["tree", "at"]), "witnesses")
    return _witnessed(layers[0], roots, levels, keep)


def merkle_manifest(leaves: DataFrame, group: str, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that have their digest in ``leaf``.

    Rows with equal ``group`` form a tree in the order of ``order``, then of their digests;
    the trees' roots form the upper tree in the order of their groups, null first.  Every
    FAN neighbours have a parent, and the last one may have fewer.  A tree of one leaf has
    the leaf as its root, and a sole leaf an empty witness.  Rows may repeat.  Columns that
    already have one of the three names are replaced.  An empty table gives an empty result.
    """
    spark = leaves.sparkSession
    names = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    plain = {c: f"c{k}" for k, c in enumerate(names)}  # so that no name meets one of a node's
    group, order, leaf = (plain[c] for c in (group, order, "leaf"))
    leaves = persist(spark, leaves.select(*[F.col(f"`{c}`").alias(k) for c, k in plain.items()]), "leaves")
    trees = leaves.groupBy(group).agg(F.count("*").alias("n"))
    trees = persist(spark, trees.select(  # one row per group
        F.col(group).alias("_group"), "n",
        (F.row_number().over(Window.orderBy(F.asc_nulls_first(group))) - 1).cast("bigint").alias("tree")), "trees")
    sizes = trees.agg(F.max("n"), F.count("*")).first()
    placed = ordinal_within(leaves, group, [F.asc_nulls_first(group), F.asc(order), F.asc(leaf)], "at")
    nodes = (placed.withColumn("digest", F.col(leaf))
             .join(broadcast_if_small(trees), F.col(group).eqNullSafe(F.col("_group"))).drop("_group"))
    lower = _layers(nodes, max(sizes[0] or 0, 2), levels)
    subroots = lower[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"),
                                F.lit(sizes[1]).cast("bigint").alias("n"), "digest")
    upper = _layers(subroots, max(sizes[1], 2), levels)
    root = upper[-1].select("digest").first()
    top = upper[-1].select("tree", "at", F.lit("").alias("witness"))
    joints = _down(upper, top, levels, ["at"]).select(F.col("at").alias("tree"), F.lit(0).alias("at"), "witness")
    subroots = broadcast_if_small(lower[-1]).select("tree", F.col("digest").alias("subroot"))
    found = _down(lower, persist(spark, joints, "witnesses"), levels, [*leaves.columns, "tree"])
    return (found.join(subroots, "tree").withColumn("root", F.lit(root and root["digest"]))
            .select(*[F.col(k).alias(c) for c, k in plain.items()], "subroot", "root", "witness"))


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their proofs, checked against copies that lost their line breaks.

    Every document whose id has an even checksum is checked in a copy without line breaks,
    the others as they are; only texts that had a line break must fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    stripped = row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", row_digest(*fields, "text").alias("leaf"),
        F.when(changed & F.contains("text", F.lit("\n")), stripped).alias("copy_leaf"))
    witness = F.col("witness")
    return (merkle_manifest(leaves, "source", "doc_id")
            .withColumn("folded_root", folded(F.coalesce("copy_leaf", "leaf"), witness))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(witness).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
