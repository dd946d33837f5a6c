"""Exact near-duplicate embeddings by joining cover trees with each other.

Vectors of length 1 whose cosine is at least ``c`` are at most ``sqrt(2 - 2c)`` apart.
Vectors are dealt into cells around pivots, and large cells again around pivots of their
own; a block is a cell, or a part of one that is still too large.  Each block gets a cover tree: nested
nodes whose radii halve from level to level.  Two trees are walked down together: a
pair of nodes that lie too far apart for their radii is dropped, one so close that all
its vectors must be near each other is taken whole, and the rest goes down a level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import stored
from tickbars.llm.components import connected_components, local_roots
from tickbars.llm.vectors import common_length, matrix, sample_vectors, unit, usable

#: Vectors of one block, levels of a tree and the radius of the first.
BLOCK = 8192
LEVELS = 4
WIDEST = 0.5
#: Most pivots of the whole table, most pivots of one large cell, and the vectors those are chosen from.
PIVOTS = 1024
INNER = 64
CELL_SAMPLE = 2048
#: Room for rounding in bounds; pairs this near the threshold are decided by their cosine.
SLACK = 1e-5
#: Node pairs held at a time.
FRONTIER = 1 << 20
#: Top nodes compared with all of the other side at a time.
STRIP = 1024


def _net(rows: np.ndarray, radius: float) -> np.ndarray:
    """For each row the first row of its node: nodes of ``radius`` whose first rows are further apart."""
    owner = np.full(len(rows), -1)
    least = 1 - radius * radius / 2
    for start in range(0, len(rows), 512):
        open_rows = start + np.flatnonzero(owner[start : start + 512] < 0)
        near = rows[open_rows] @ rows.T >= least
        for i, close in zip(open_rows, near):
            if owner[i] < 0:
                owner[close & (owner < 0)] = i
                owner[i] = i
    return owner


def cover_levels(rows: np.ndarray) -> np.ndarray:
    """Node of each row (the index of the node's first row) on every level, one column per level."""
    levels = np.empty((len(rows), LEVELS), dtype=np.int32)
    groups, radius = [np.arange(len(rows))] if len(rows) else [], WIDEST
    for level in range(LEVELS):
        below = []
        for group in groups:
            owner = group[_net(rows[group], radius)]
            levels[group, level] = owner
            order = np.argsort(owner, kind="stable")
            cuts = np.flatnonzero(np.diff(owner[order])) + 1
            below += [g for g in np.split(group[order], cuts) if len(g) > 1]
        levels[:, level + 1 :] = np.arange(len(rows))[:, None]
        groups, radius = below, radius / 2
    return levels


class _Side:
    """Rows in tree order: every node is a range of rows that starts with its centre."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, copies: np.ndarray) -> None:
        self.rows = vectors
        self.count = np.concatenate([[0], np.cumsum(copies)])
        self.starts, self.ends, self.radius = [], [], []
        change = np.zeros(len(vectors), dtype=bool)
        change[:1] = True
        for level in range(levels.shape[1] + 1):
            if level < levels.shape[1]:
                change[1:] |= levels[1:, level] != levels[:-1, level]
            else:
                change[:] = True
            start = np.flatnonzero(change)
            end = np.append(start[1:], len(vectors))
            centre = np.repeat(start, end - start)
            gap = vectors - vectors[centre]
            far = np.sqrt(np.einsum("ij,ij->i", gap, gap))
            self.starts.append(start)
            self.ends.append(end)
            self.radius.append(np.maximum.reduceat(far, start) if len(start) else far)

    def below(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end of the nodes' children, as positions on the next level."""
        starts = self.starts[level + 1]
        return np.searchsorted(starts, self.starts[level][nodes]), np.searchsorted(starts, self.ends[level][nodes])


def _pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with i in [a0, a1) and j in [b0, b1), for each quadruple."""
    width, each = b1 - b0, (a1 - a0) * (b1 - b0)
    which = np.repeat(np.arange(len(a0)), each)
    offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return a0[which] + offset // width[which], b0[which] + offset % width[which]


def near_nodes(a: _Side, b: _Side, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges of rows (a0, a1, b0, b1) between which every pair has at least ``cosine``.

    Together they hold each such pair once.  With ``a is b`` a pair of ranges comes in one order.
    """
    reach = np.sqrt(2 - 2 * cosine)
    last = len(a.starts) - 1
    heads_a, heads_b = (side.rows[side.starts[0]].astype(np.float32) for side in (a, b))
    radius_a, radius_b = a.radius[0], b.radius[0]
    # Single precision and the widest node of the other side only pick the pairs to look at.
    least = 1 - np.minimum(reach + SLACK + radius_a + radius_b.max(initial=0), 2) ** 2 / 2 - SLACK
    stack = []
    for start in range(0, len(heads_a), STRIP):
        from_ = start if a is b else 0
        dots = heads_a[start : start + STRIP] @ heads_b[from_:].T
        i, j = np.nonzero(dots >= least[start : start + STRIP, None].astype(np.float32))
        near = 2 - 2 * dots[i, j] <= (reach + 2 * SLACK + radius_a[i + start] + radius_b[j + from_]) ** 2
        stack.append((0, i[near] + start, j[near] + from_))
        while stack:
            level, i, j = stack.pop()
            if a is b:
                i, j = i[i <= j], j[i <= j]
            if len(i) > FRONTIER:
                half = len(i) // 2
                stack += [(level, i[half:], j[half:]), (level, i[:half], j[:half])]
                continue
            if not len(i):
                continue
            x, y = a.rows[a.starts[level][i]], b.rows[b.starts[level][j]]
            dot = np.einsum("ij,ij->i", x, y)
            apart = np.sqrt(np.maximum(2 - 2 * dot, 0))
            wide = a.radius[level][i] + b.radius[level][j]
            if level == last:
                whole, open_ = dot >= cosine, np.zeros(len(i), dtype=bool)
            else:
                whole = apart + wide <= reach - SLACK
                open_ = ~whole & (apart - wide <= reach + SLACK)
            yield a.starts[level][i[whole]], a.ends[level][i[whole]], b.starts[level][j[whole]], b.ends[level][j[whole]]
            if open_.any():
                a0, a1 = a.below(level, i[open_])
                b0, b1 = b.below(level, j[open_])
                size = np.cumsum((a1 - a0) * (b1 - b0))
                for part in np.split(np.arange(len(a0)), np.flatnonzero(np.diff(size // FRONTIER)) + 1):
                    stack.append((level + 1, *_pairs(a0[part], a1[part], b0[part], b1[part])))


def _span(size: int, start: np.ndarray, end: np.ndarray, amount: np.ndarray) -> np.ndarray:
    """Sum of ``amount`` over the ranges that hold each position."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, start, amount)
    np.add.at(change, end, -amount)
    return np.cumsum(change)[:size]


def link_counts(a: _Side, b: _Side, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Near rows on the other side, copies included, and connected roots; rows of ``a``, then of ``b``.

    With ``a is b`` there is one set of rows and each is near itself.
    """
    same = a is b
    shift = 0 if same else len(a.rows)
    size = shift + len(b.rows)
    links, root = np.zeros(size, dtype=np.int64), np.arange(size)
    for a0, a1, b0, b1 in near_nodes(a, b, cosine):
        if not len(a0):
            continue
        other = a0 != b0 if same else np.ones(len(a0), dtype=bool)
        links += _span(size, a0, a1, b.count[b1] - b.count[b0])
        links += _span(size, b0[other] + shift, b1[other] + shift, (a.count[a1] - a.count[a0])[other])
        # All rows of a range have a common neighbour, so each is connected to the next.
        first, end = np.concatenate([a0, b0 + shift]), np.concatenate([a1, b1 + shift])
        linked = np.flatnonzero(_span(size, first, end - 1, np.ones(len(first), dtype=np.int64)))
        rows = np.arange(size)
        root = local_roots(size, np.concatenate([a0, linked, rows]), np.concatenate([b0 + shift, linked + 1, root]))
    return links, root


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows of the sample, each the farthest from those before it."""
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _distance(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _cells(dealt: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, rows and radius of every cell that holds a vector: one row per pivot."""
    found = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("cell").toArrow()
    return tuple(found[name].to_numpy() for name in ("cell", "n", "radius"))


def _inner_pivots(dealt: DataFrame) -> dict[int, np.ndarray]:
    """For each cell with more than ``BLOCK`` vectors, pivots among them: one per block, ``INNER`` at most."""
    large = dealt.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    drawn = F.pmod(F.xxhash64(F.lit("cell"), "vec_id"), F.col("n")) < CELL_SAMPLE
    block, most = BLOCK, INNER

    def choose(rows: pa.Table) -> pa.Table:
        vectors = unit(matrix(rows["vector"]))[np.argsort(rows["vec_id"].to_numpy(), kind="stable")]
        chosen = _pivots(vectors, min(most, -(-rows["n"][0].as_py() // block)))
        cell = pa.array([rows["cell"][0].as_py()] * len(chosen), pa.int32())
        return pa.table({"cell": cell, "pivot": pa.array(list(chosen), pa.list_(pa.float64()))})

    found = dealt.join(F.broadcast(large), "cell").where(drawn).select("cell", "n", "vec_id", "vector")
    found = found.groupBy("cell").applyInArrow(choose, "cell int, pivot array<double>").toArrow()
    cell, pivots = found["cell"].to_numpy(), matrix(found["pivot"])
    return {int(c): pivots[cell == c] for c in np.unique(cell)}


def _met_cells(
    vectors: np.ndarray, pivots: np.ndarray, reach: np.ndarray, inner: list[np.ndarray], inner_reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, inner cell) near enough for a link, in order of the rows.

    Inner cells are numbered through the outer ones; only those of outer cells that a row reaches are looked at.
    """
    rows, cells = np.nonzero(_distance(vectors, pivots) <= reach)
    first = np.cumsum([0, *map(len, inner)])
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    for cell in np.unique(cells):
        at = rows[cells == cell]
        i, j = np.nonzero(_distance(vectors[at], inner[cell]) <= inner_reach[first[cell] : first[cell + 1]])
        found.append((at[i], first[cell] + j))
    rows, cells = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(rows, kind="stable")
    return rows[order], cells[order]


def near_duplicates(
    rows: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding", sample_rows: int = 8192
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``, and
    ``component_id`` is the smallest key reachable over such links; a row is kept if it
    names its component.  Vectors that are null, zero, hold null or non-finite
    components, or differ in length from most link with nothing.  Equal vectors are one
    node with a count.  ``key`` is a distinct long.  An empty input gives an empty result.

    A block meets only the blocks whose pivot is near enough for some pair, so clustered
    data need few of them; where all vectors lie equally far apart every block meets
    every other, which no exact method avoids.  The pivots, which every task holds, are
    at most ``PIVOTS * INNER``.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(key).cast("long").alias("vec_id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    good = named.where("vector is not null")
    good = good.where(F.size("vector") == common_length(good))
    kind = dict(good.dtypes)["vector"]
    distinct = stored(good.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    sample, count = sample_vectors(distinct, "vec_id", "vector", sample_rows)
    if not count:
        return named.select(
            F.col("vec_id").alias(key),
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    pivots = _pivots(unit(sample), min(PIVOTS, -(-count // BLOCK)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distance(unit(matrix(batch.column(0))), pivots)
                cell = away.argmin(axis=1).astype(np.int32)
                added = [pa.array(cell), pa.array(away.min(axis=1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "cell", "away"])

    nodes = distinct.select("vector", "vec_id", "copies")
    dealt = stored(nodes.mapInArrow(deal, f"vector {kind}, vec_id long, copies long, cell int, away double"), "cells")
    outer_reach = np.full(len(pivots), -10.0)
    cell, _, radius = _cells(dealt)
    outer_reach[cell] = radius + reach
    large = _inner_pivots(dealt)
    inner = [large.get(i, pivots[i : i + 1]) for i in range(len(pivots))]
    offset = np.cumsum([0, *map(len, inner)])

    def deal_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, outer = unit(matrix(batch.column(0))), batch.column(3).to_numpy()
                cell, away = np.empty(len(outer), dtype=np.int32), np.empty(len(outer))
                for c in np.unique(outer):
                    gap = _distance(vectors[outer == c], inner[c])
                    cell[outer == c], away[outer == c] = offset[c] + gap.argmin(axis=1), gap.min(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(cell), pa.array(away)], batch.schema.names)

    if large:
        dealt = stored(dealt.mapInArrow(deal_again, dealt.schema), "inner-cells")
    cell, size, radius = _cells(dealt)
    parts, inner_reach = np.zeros(offset[-1], dtype=np.int64), np.full(offset[-1], -10.0)
    parts[cell], inner_reach[cell] = -(-size // BLOCK), radius + reach
    first = np.cumsum(parts) - parts
    blocks = spark.createDataFrame(
        [(int(c), int(first[c]), int(parts[c])) for c in cell], "cell int, first int, parts int"
    )
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))

    def grow(rows: pa.Table) -> pa.Table:
        vectors = unit(matrix(rows["vector"]))
        levels = cover_levels(vectors)
        order = np.lexsort((np.arange(len(levels)), *levels.T[::-1]))
        row, met = _met_cells(vectors[order], pivots, outer_reach, inner, inner_reach)
        each = parts[met]
        partners = np.repeat(first[met] - np.cumsum(each) + each, each) + np.arange(each.sum())
        ends = np.cumsum(np.bincount(row, weights=each, minlength=len(order)))
        lists = pa.list_(pa.int32())
        out = rows.select(["vector", "vec_id", "copies", "block"]).take(pa.array(order))
        out = out.append_column("place", pa.array(np.arange(len(order)), pa.int32()))
        out = out.append_column("levels", pa.array(levels[order].tolist(), lists))
        ends = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        return out.append_column("partners", pa.ListArray.from_arrays(ends, pa.array(partners, pa.int32())))

    grown = dealt.join(F.broadcast(blocks), "cell").withColumn("block", block.cast("int")).groupBy("block").applyInArrow(
        grow, f"vector {kind}, vec_id long, copies long, block int, place int, levels array<int>, partners array<int>"
    )

    def join(rows: pa.Table) -> pa.Table:
        block, place = rows["block"].to_numpy(), rows["place"].to_numpy()
        order = np.lexsort((place, block))
        rows = rows.take(pa.array(order))
        vectors, levels = unit(matrix(rows["vector"])), matrix(rows["levels"]).astype(np.int32)
        copies, ids, block = rows["copies"].to_numpy(), rows["vec_id"].to_numpy(), block[order]
        cut = int(np.searchsorted(block, block[0], side="right"))
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        if low == high:
            side = _Side(vectors, levels, copies)
            links, root = link_counts(side, side, cosine)
        elif cut == len(ids):
            links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        else:
            links, root = link_counts(
                _Side(vectors[:cut], levels[:cut], copies[:cut]), _Side(vectors[cut:], levels[cut:], copies[cut:]), cosine
            )
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[root[some]]})

    met = (
        grown.withColumn("partner", F.explode("partners"))
        .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
        .drop("partner", "partners")
    )
    links = stored(met.groupBy("low", "high").applyInArrow(join, "vec_id long, links long, root long"), "vector-links")
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    placed = distinct.join(counts, "vec_id").join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    groups = placed.select("vector", "links", F.coalesce("root", "vec_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return named.join(groups, "vector", "left").select(
        F.col("vec_id").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
