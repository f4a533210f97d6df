"""Connected components of a link table, as joins and aggregates.

Nothing is collected: each round hangs every node below its smallest known
neighbour, turns its other links into links between those neighbours, and lets
every node skip to its parent's parent.  A group's depth halves per round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links inside one task: each node with the smallest node it reaches.

    Returns (node, smallest) without the smallest nodes themselves.
    """
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[: len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) to (node, root): root is the smallest node reached.

    Nodes without a link to another node, and links with a null end, are left out.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("a is not null and b is not null and node > low").distinct(), "links")
    while True:
        parents = stored(edges.groupBy("node").agg(F.min("low").alias("root")), "parents")
        grand = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        lifted = parents.join(grand, "root", "left").select(
            "node", F.coalesce("above", "root").alias("low"), F.col("above").isNotNull().alias("moved"))
        across = edges.join(parents, "node").where("low > root").select(
            F.col("low").alias("node"), F.col("root").alias("low"), F.lit(True).alias("moved"))
        found = stored(lifted.union(across).groupBy("node", "low").agg(F.max("moved").alias("moved")), "links")
        edges = found.select("node", "low")
        if found.where("moved").isEmpty():
            return edges.withColumnRenamed("low", "root")
