"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of one language form a binary tree, in order of their ids, and the
roots of the languages form the tree above them. Trees are built in superblocks
of neighbouring nodes, each in one step:

1. Upwards, every superblock is reduced to one node, until one is left.
2. Downwards, the nodes of a superblock meet those that lie outside of it on
   their way to the root. Both are cogrouped, and one function finishes the
   superblock's own subtree, joins the proofs and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.workspace import new_workspace

# What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A superblock has two to this power of nodes.
BLOCK_LEVELS = 10

# Tables of at most this many rows are broadcast (some 60 bytes each).
BROADCAST_ROWS = 500_000

_TREE = [T.StructField("tree", T.StringType()), T.StructField("place", T.LongType())]
_NODE = T.StructType([*_TREE, T.StructField("n", T.LongType()), T.StructField("item", T.StringType()), T.StructField("digest", T.StringType())])
_TEXTS = ("subroot", "root", "siblings", "sides")
_PROVED = T.StructType([*_TREE, T.StructField("item", T.StringType()), T.StructField("digest", T.StringType()), *(T.StructField(name, T.StringType()) for name in _TEXTS)])


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of one row: every value with its length in UTF-8 bytes, so that no two rows read alike."""
    text = [values[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang, leaf, subroot, root, proof, sides, folded_root, verified``.

    ``root`` stands for the whole dataset and ``subroot`` for the rows of one
    language. ``proof`` joins the 32-byte digests that lead from the leaf to
    the root, and ``sides`` tells for each level whether its digest stands left
    (``L``) or right (``R``) of the own one or is absent (``-``).

    ``received`` gives values of fields as another copy of the dataset has
    them, as expressions over ``docs``. Their leaves are folded with the proofs
    of ``docs`` to ``folded_root``; ``verified`` tells whether that is ``root``.

    Rows are ordered by ``doc_id``, NULL first, and equal ids by their leaves.
    Rows without a language form a tree of their own, which comes first.
    Repeated rows are leaves of their own. An empty table has no manifest. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    work = new_workspace(spark, "manifest")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work.table(name))
        return spark.read.parquet(work.table(name))

    stored = {name: F.col(name) for name in FIELDS}
    other = stored | (received or {})
    changed = [~other[name].eqNullSafe(stored[name]) for name in received or {}]
    arrived = F.when(F.array_contains(F.array(*changed, F.lit(False)), True), leaf_digest(other))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = _placed(docs.select(tree.alias("tree"), "doc_id", leaf_digest(stored).alias("digest"), arrived.alias("received")), "doc_id", saved, "leaves")
    languages = _upwards(leaves, block_levels, saved, "languages")
    subroots = _placed(languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest"), "item", saved, "subroots")
    top = _upwards(subroots, block_levels, saved, "top")

    above = top[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.lit("").alias("siblings"), F.lit("").alias("sides"))
    above = _downwards(top[:-1], above, block_levels, saved, "top-proofs")
    above = above.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "siblings", "sides")
    above = _downwards(languages[1:-1], above, block_levels, saved, "language-proofs")
    return _verified(leaves, above, docs.schema["doc_id"], block_levels)


def _placed(nodes: DataFrame, order: str, saved: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, by ``order`` and digest, and its number of nodes ``n``."""
    ordered = nodes.repartitionByRange("tree", order, "digest").sortWithinPartitions("tree", order, "digest")
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()), name)
    runs = ordered.groupBy("tree", F.shiftright("row", 33).alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("size").over(of_tree.orderBy("part")) - F.col("size")
    runs = saved(runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(of_tree).alias("n")), f"{name}-runs")
    runs = F.broadcast(runs) if runs.count() <= BROADCAST_ROWS else runs
    placed = ordered.withColumn("part", F.shiftright("row", 33)).join(runs, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _pairs(digests: list[str]) -> list[str]:
    """The nodes one level up; a last node without a partner goes up alone."""
    return [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _subtree(digests: list[str], n: int, block_levels: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes up to one; ``n`` nodes of the tree are on their level."""
    levels = [digests]
    for _ in range(min(block_levels, (n - 1).bit_length())):
        levels.append(_pairs(levels[-1]))
    return levels


def _upwards(nodes: DataFrame, block_levels: int, saved: Callable[[DataFrame, str], DataFrame], name: str) -> list[DataFrame]:
    """The given nodes, those of their superblocks, and so on up to one node per tree."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        n = int(block.n.iloc[0])
        node = _subtree(block.digest.tolist(), n, block_levels)[-1][0]
        place = int(block.place.iloc[0]) >> block_levels
        return pd.DataFrame([[block.tree.iloc[0], place, -(-n >> block_levels), None, node]], columns=_NODE.names)

    levels = [nodes]
    while True:
        blocks = levels[-1].select("tree", "place", "n", "digest").groupBy("tree", F.shiftright("place", block_levels))
        levels.append(saved(blocks.applyInPandas(reduce, _NODE), f"{name}-{len(levels)}"))
        if levels[-1].where("n > 1").isEmpty():
            return levels


def _proofs(levels: list[list[str]], siblings: str, sides: str) -> list[tuple[str, str]]:
    """Siblings and sides from every node of a superblock up to the root, given those of the superblock."""
    proofs = [(siblings, sides)]
    for nodes in reversed(levels[:-1]):
        at = []
        for i in range(len(nodes)):
            beyond, where = proofs[i >> 1]
            other = i ^ 1
            at.append((nodes[other] + beyond, ("L" if other < i else "R") + where) if other < len(nodes) else (beyond, "-" + where))
        proofs = at
    return proofs


def fold(digest: str, siblings: str, sides: str) -> str:
    """The root that a leaf and its proof lead to."""
    start = 0
    for side in sides:
        other = "" if side == "-" else siblings[start : start + 64]
        start += len(other)
        digest = hashlib.sha256((other + digest if side == "L" else digest + other).encode()).hexdigest()
    return digest


def _cogrouped(nodes: DataFrame, above: DataFrame, block_levels: int):
    blocks = nodes.groupBy("tree", F.shiftright("place", block_levels).alias("block"))
    return blocks.cogroup(above.withColumnRenamed("place", "block").groupBy("tree", "block"))


def _downwards(levels: list[DataFrame], above: DataFrame, block_levels: int, saved: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """Proofs for the nodes of the lowest of ``levels``, given those of the level over the highest."""

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, over = block.sort_values("place"), outer.iloc[0]
        proofs = _proofs(_subtree(block.digest.tolist(), int(block.n.iloc[0]), block_levels), over.siblings, over.sides)
        siblings, sides = zip(*proofs, strict=True)
        return block[["tree", "place", "item", "digest"]].assign(subroot=over.subroot, root=over.root, siblings=siblings, sides=sides)

    for number, nodes in enumerate(reversed(levels)):
        above = saved(_cogrouped(nodes.select(_NODE.names), above.select("tree", "place", *_TEXTS), block_levels).applyInPandas(prove, _PROVED), f"{name}-{number}")
    return above


def _verified(leaves: DataFrame, above: DataFrame, doc_id: T.StructField, block_levels: int) -> DataFrame:
    """The manifest: each superblock of leaves with its proofs, and what the received leaves fold to."""

    def verify(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, over = block.sort_values("place"), outer.iloc[0]
        leaf = block.digest.tolist()
        proofs = _proofs(_subtree(leaf, int(block.n.iloc[0]), block_levels), over.siblings, over.sides)
        folded = [fold(changed or own, *proof) for own, changed, proof in zip(leaf, block.received, proofs, strict=True)]
        return pd.DataFrame(
            {
                "doc_id": block.doc_id,
                "lang": block.tree.str[1:].where(block.tree != "", None),
                "leaf": leaf,
                "subroot": over.subroot,
                "root": over.root,
                "proof": [bytes.fromhex(siblings) for siblings, _ in proofs],
                "sides": [sides for _, sides in proofs],
                "folded_root": folded,
                "verified": [root == over.root for root in folded],
            }
        )

    texts = lambda *names: [T.StructField(name, T.StringType()) for name in names]
    schema = T.StructType([doc_id, *texts("lang", "leaf", "subroot", "root"), T.StructField("proof", T.BinaryType()), *texts("sides", "folded_root"), T.StructField("verified", T.BooleanType())])
    return _cogrouped(leaves, above.select("tree", "place", *_TEXTS), block_levels).applyInPandas(verify, schema)
