"""Connected components of an undirected graph held as DataFrames.

Every round contracts the graph. A node with a smaller neighbour is hung on the
least one, and the trees that arise are flattened by pointer jumping. Then both
ends of every link are replaced by their roots; links within a tree and repeated
ones vanish, so the next round only sees what is still apart. It ends when no
link is left, and every node then has the least node of its component.
Each step is checkpointed to the session's checkpoint folder, which keeps the
plan small and lets a lost executor recompute one step instead of the whole
history.

Up to a counted number of nodes the roots are broadcast to the links, so a
large component never meets in one task. Beyond it both sides of each join
are stored first, which lets Spark split a frequent root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.workspace import checkpoint_root

# Labels of at most this many nodes are broadcast (16 bytes each).
BROADCAST_NODES = 500_000

# Small graphs run in few tasks: one for this many links and nodes.
ROWS_PER_TASK = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Label every node with the least node reachable from it.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (direction is ignored). Returns ``node, component, component_size``.
    """
    checkpoint_root(nodes.sparkSession)
    ends = edges.where(F.col("src") != F.col("dst"))
    links = ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    n_nodes, n_links = labels.count(), links.count()
    joined = F.broadcast if n_nodes <= broadcast_nodes else (lambda df: df)

    def stored(df: DataFrame) -> DataFrame:
        return df.coalesce(math.ceil((n_nodes + n_links + 1) / ROWS_PER_TASK)).checkpoint()

    links, labels = links.coalesce(math.ceil((n_links + 1) / ROWS_PER_TASK)), labels.coalesce(math.ceil((n_nodes + 1) / ROWS_PER_TASK))
    while not links.isEmpty():
        roots = _flattened(stored(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root"))), joined, stored)
        labels = stored(_replaced(labels, "label", roots, joined))
        links = _replaced(_replaced(links, "src", roots, joined), "dst", roots, joined).where("src <> dst")
        links = stored(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(joined(sizes), "label").select(
        "node", F.col("label").alias("component"), "component_size"
    )


def _replaced(df: DataFrame, column: str, roots: DataFrame, joined) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their roots, where they have one."""
    known = joined(roots.select(F.col("node").alias(column), F.col("root").alias("_root")))
    return df.join(known, column, "left").withColumn(column, F.coalesce("_root", column)).select(df.columns)


def _flattened(parents: DataFrame, joined, stored) -> DataFrame:
    """``node, root`` with roots that hang on no other node, from nodes with a smaller one each."""
    while True:
        above = joined(parents.select(F.col("node").alias("root"), F.col("root").alias("_above")))
        jumped = stored(parents.join(above, "root", "left").select("node", F.coalesce("_above", "root").alias("root"), F.col("_above").isNotNull().alias("moved")))
        parents = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return parents
