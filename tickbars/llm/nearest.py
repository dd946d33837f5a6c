"""Approximate nearest neighbours by a tree of k-means clusters, searched best bin first.

The top of the tree is fitted on a bounded sample; leaves that hold too many of all
vectors are split again where their vectors lie, so the tree grows with the table.
Every vector is filed under one leaf.  A query walks the tree with a priority queue that always opens the cluster with the
largest inner product next.  How many leaves a query visits is calibrated: exact
neighbours of a few queries are found among all vectors, and the visits widen until
they would have met the asked share of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.common import stored
from tickbars.llm.vectors import common_length, matrix, sample_vectors, usable

#: Rows, and queries, that one task scores together.
BLOCK = 8192
ASKED = 32768
#: Fewest rows worth a leaf of their own, and sampled rows behind every leaf split off later.
LEAF = 1024
LEAF_SAMPLE = 64
FOUND = "query long, vec_id long, score double"


@dataclass
class Tree:
    """``children[node]`` lists a node's children; a node without children is leaf ``leaf[node]``."""

    centers: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def add(self, center: np.ndarray) -> int:
        self.centers.append(center)
        self.children.append([])
        self.leaf.append(-1)
        return len(self.leaf) - 1

    def graft(self, nodes: pa.Table) -> None:
        """Put trees below leaves: rows (leaf, node, parent, center), node 0 being the leaf itself."""
        at = {leaf: node for node, leaf in enumerate(self.leaf) if leaf >= 0}
        placed: dict[tuple[int, int], int] = {}
        centers = matrix(nodes["center"])
        leaf, node, parent = (nodes[name].to_numpy() for name in ("leaf", "node", "parent"))
        for i in np.lexsort((node, leaf)):
            above = placed.get((leaf[i], parent[i]), at[leaf[i]])
            placed[leaf[i], node[i]] = self.add(centers[i])
            self.children[above].append(placed[leaf[i], node[i]])
        self.leaves = 0
        for i, below in enumerate(self.children):
            self.leaf[i] = -1 if below else self.leaves
            self.leaves += not below

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: down the tree by the nearest center."""
        out = np.zeros(len(rows), dtype=np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if not self.children[node]:
                out[at] = self.leaf[node]
                continue
            below = self.children[node]
            near = _nearest(rows[at], np.stack([self.centers[c] for c in below]))
            todo += [(c, at[near == i]) for i, c in enumerate(below) if (near == i).any()]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaf[node]
                continue
            below = self.children[node]
            for score, child in zip(np.stack([self.centers[c] for c in below]) @ query, below):
                heapq.heappush(queue, (-float(score), child))


def _nearest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (rows @ centers.T - np.einsum("ij,ij->i", centers, centers) / 2).argmax(axis=1)


def fit_tree(sample: np.ndarray, branching: int = 8, leaf_rows: int = 128, rounds: int = 8, seed: int = 1) -> Tree:
    """Split the sample by k-means, and each cluster again, until at most ``leaf_rows`` are left."""
    rng = np.random.default_rng(seed)
    tree = Tree()
    todo = [(tree.add(sample.mean(axis=0)), sample)]
    while todo:
        node, rows = todo.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_rows else rows[:1]
        if len(distinct) < 2:
            tree.leaf[node] = tree.leaves
            tree.leaves += 1
            continue
        centers = distinct[rng.choice(len(distinct), min(branching, len(distinct)), replace=False)]
        for _ in range(rounds):
            near = _nearest(rows, centers)
            centers = np.stack([rows[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centers)])
        near = _nearest(rows, centers)
        filled = [i for i in range(len(centers)) if (near == i).any()]
        if len(filled) < 2:
            tree.leaf[node] = tree.leaves
            tree.leaves += 1
            continue
        for i in filled:
            child = tree.add(centers[i])
            tree.children[node].append(child)
            todo.append((child, rows[near == i]))
    return tree


def split_large_leaves(tree: Tree, filed: DataFrame, most: int) -> bool:
    """Split every leaf with more than ``most`` rows of ``filed``, each in one task; False if there is none.

    A leaf is split on ``LEAF_SAMPLE`` of its rows for every ``most`` it holds.
    """
    large = filed.groupBy("leaf").count().where(F.col("count") > most)
    drawn = F.pmod(F.xxhash64(F.lit("leaf"), "vec_id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, LEAF_SAMPLE / most)))

    def split(rows: pa.Table) -> pa.Table:
        vectors = matrix(rows["vector"])[np.argsort(rows["vec_id"].to_numpy(), kind="stable")]
        below = fit_tree(vectors, leaf_rows=LEAF_SAMPLE)
        parent = {child: node for node, children in enumerate(below.children) for child in children}
        nodes = sorted(parent)
        return pa.table(
            {
                "leaf": pa.array([rows["leaf"][0].as_py()] * len(nodes), pa.int32()),
                "node": pa.array(nodes, pa.int32()),
                "parent": pa.array([parent[n] for n in nodes], pa.int32()),
                "center": pa.array([below.centers[n] for n in nodes], pa.list_(pa.float64())),
            }
        )

    # One row per node of the tree, whose size ``most`` bounds.
    found = filed.where(drawn).join(F.broadcast(large), "leaf").select("leaf", "vec_id", "vector").groupBy("leaf")
    nodes = found.applyInArrow(split, "leaf int, node int, parent int, center array<double>").toArrow()
    if nodes.num_rows:
        tree.graft(nodes)
    return nodes.num_rows > 0


def best_rows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` rows of largest inner product, ties to the smaller id.

    The fast matrix product only picks candidates; their scores are summed again row
    by row, so equal vectors get equal scores wherever they stand.
    """
    for start in range(0, len(queries), 256):
        part = queries[start : start + 256]
        rough = part @ rows.T
        for i, (query, scores) in enumerate(zip(part, rough), start):
            if len(scores) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                at = np.flatnonzero(scores >= least - 1e-9 * (1 + abs(least)))
            else:
                at = np.arange(len(scores))
            exact = (rows[at] * query).sum(axis=1)
            order = np.lexsort((ids[at], -exact))[:k]
            yield i, ids[at][order], exact[order]


def _found(query_ids: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    parts = list(best_rows(queries, rows, ids, k)) if len(rows) else []
    return pa.table(
        {
            "query": pa.array(np.repeat(query_ids[[p[0] for p in parts]], [len(p[1]) for p in parts]) if parts else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([p[1] for p in parts]) if parts else [], pa.int64()),
            "score": pa.array(np.concatenate([p[2] for p in parts]) if parts else [], pa.float64()),
        }
    )


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, ranked; Spark drops the others before it shuffles."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_visit(filed: DataFrame, tree: Tree, queries: np.ndarray, k: int, recall: float) -> int:
    """Leaves a search must open to meet ``recall`` of the exact neighbours of ``queries`` in all of ``filed``."""
    ids = np.arange(len(queries))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaf = matrix(batch.column(0)), batch.column(1).to_numpy()
            if len(rows):
                found = _found(ids, queries, rows, np.arange(len(rows)), k)
                found = found.set_column(1, "vec_id", pa.array(leaf[found["vec_id"].to_numpy()].astype(np.int64)))
                yield from found.to_batches()

    best = _top(filed.select("vector", "leaf").mapInArrow(scan, FOUND), k).select("query", "vec_id").collect()
    order = {i: {leaf: n for n, leaf in enumerate(tree.visits(q), 1)} for i, q in enumerate(queries)}
    needed = np.sort([order[r["query"]][r["vec_id"]] for r in best])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = 8192,
    calibration_queries: int = 128,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest inner product met for each query.

    A query's own row is no candidate of it.  Vectors that are null, zero, hold null or
    non-finite components, or differ in length from most take no part.  Equal vectors
    are searched once, and of those only the ``k + 1`` smallest keys are candidates,
    which is all that any query can need; so a vector that fills a third of the table
    costs no more than any other.  Empty inputs give an empty result.

    A leaf holds about twice the square root of the number of rows at most, so the share of
    rows that a query meets falls as the table grows, and the tree, which every task holds,
    grows with the square root only.
    """
    spark = rows.sparkSession
    good = rows.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    length = common_length(good)
    if not length:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    good = good.where(F.size("vector") == length)
    kept = good.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = queries.where(usable(F.col(vector)) & (F.size(vector) == length)).select(
        F.col(key).cast("long").alias("query_id"), F.col(vector).alias("vector")
    )
    sample, count = sample_vectors(good, "vec_id", "vector", sample_rows)
    tree = fit_tree(sample)

    kind = dict(good.dtypes)["vector"]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(matrix(batch.column(1))) if batch.num_rows else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    def all_filed(vectors: DataFrame) -> DataFrame:
        return stored(vectors.select("vec_id", "vector").mapInArrow(file, f"vec_id long, vector {kind}, leaf int"), "filed-vectors")

    filed = all_filed(kept)
    if split_large_leaves(tree, filed, max(LEAF, 2 * math.isqrt(count))):
        filed = all_filed(filed)
    visits = leaves_to_visit(filed, tree, sample[:: max(1, len(sample) // calibration_queries)][:calibration_queries], k + 1, recall)

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [list(islice(tree.visits(query), visits)) for query in matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["query", "vector", "leaves"])

    distinct = asked.groupBy("vector").agg(F.min("query_id").alias("query")).select("query", "vector")
    distinct = stored(distinct.mapInArrow(open_leaves, f"query long, vector {kind}, leaves array<int>"), "queries")
    opened = distinct.select("query", "vector", F.explode("leaves").alias("leaf"))
    # A leaf with many rows or queries is cut into parts on either side, and all its parts meet.
    rows_in = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_parts"))
    asked_in = opened.groupBy("leaf").agg(F.ceil(F.count("*") / ASKED).cast("int").alias("query_parts"))
    parts = F.broadcast(stored(rows_in.join(asked_in, "leaf"), "leaf-parts"))

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other."""
        return (
            side.join(parts, "leaf")
            .withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select(key, "vector", "leaf", "row_part", "query_part")
        )

    def score(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        if not asking.num_rows or not candidates.num_rows:
            return _found(np.empty(0), np.empty((0, 0)), np.empty((0, 0)), np.empty(0), k)
        ids = candidates["vec_id"].to_numpy()
        return _found(asking["query"].to_numpy(), matrix(asking["vector"]), matrix(candidates["vector"]), ids, k + 1)

    meeting = [
        side.groupBy("leaf", "row_part", "query_part")
        for side in (dealt(opened, "query", "query_part", "row_part"), dealt(filed, "vec_id", "row_part", "query_part"))
    ]
    found = meeting[0].cogroup(meeting[1]).applyInArrow(score, FOUND)
    best = _top(found, k + 1).drop("rank")
    back = asked.join(distinct, "vector").select("query_id", "query").join(best, "query").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return back.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
