"""Connected components of links between long ids, in tasks and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. n-1`` and links (a[i], b[i]), the smallest node each is connected to."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(a, b), np.maximum(a, b)
        hook = np.arange(n)
        np.minimum.at(hook, high, low)
        while True:
            further = hook[hook]
            if np.array_equal(further, hook):
                break
            hook = further
        root = hook[root]
        a, b = hook[a], hook[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between long ids to (node, root), the smallest id each node reaches.

    Only nodes with a link to another node are returned.  In every round each node
    hooks to its smallest neighbour, hooks are followed once more, and linked nodes
    merge; the links that are left shrink at least by half, so the rounds grow with
    the logarithm of the longest chain.  Neighbours are only ever reduced to their
    minimum, never gathered, so a node may have any number of links.
    """
    both = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    left = stored(both.select("l.*").distinct(), "links")
    roots = left.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not left.isEmpty():
        hook = left.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        onward = hook.select(F.col("a").alias("to"), F.col("to").alias("further"))
        hook = stored(hook.join(onward, "to").select("a", F.col("further").alias("to")), "hooks")
        other = hook.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        moved = left.join(hook, "a").join(other, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
        left = stored(moved.where("a <> b").distinct(), "links")
        onto = hook.select(F.col("a").alias("root"), F.col("to").alias("__to"))
        roots = stored(
            roots.join(onto, "root", "left").select("node", F.coalesce("__to", "root").alias("root")), "roots"
        )
    return roots
