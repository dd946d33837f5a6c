"""SimHash fingerprints and a self-join of their binary trie within a few differing bits.

A fingerprint has 64 bits.  Cut into ``max_bits + 2`` blocks, two fingerprints that
differ in ``max_bits`` bits or fewer agree in at least two blocks.  For every pair of
blocks the fingerprints are therefore re-ordered so that the two blocks come first, and
each node of that trie below the shared blocks is a unit of work: its subtree is joined
with itself.  The traversal walks pairs of nodes down together, adds a differing bit
where the branches part, and drops a pair once it has more than ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import stored
from tickbars.llm.components import connected_components, local_roots

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time, and node pairs held at a time.
CHUNK = 1 << 16
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is set if over half the hashes set it.

    A-Z count as lower case and words end at ASCII white space.  A text with fewer
    words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        n = len(words) - shingle + 1
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(rows: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Replace column ``text`` by ``fingerprint``, a long that holds the 64 bits."""
    kept = [c for c in rows.columns if c not in (text, "fingerprint")]
    source = rows.select(*kept, text)
    schema = source.drop(text).withColumn("fingerprint", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(kept))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], [*kept, "fingerprint"])

    return source.mapInArrow(run, schema)


def _block_bounds(blocks: int) -> list[tuple[int, int]]:
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    return list(zip(cuts, cuts[1:]))


def _reordered(value: Column, first: tuple[int, int], bounds: list[tuple[int, int]]) -> tuple[Column, int]:
    """``value`` with the two chosen blocks as its leading bits; their width."""
    order = [bounds[i] for i in first] + [b for i, b in enumerate(bounds) if i not in first]
    out, at = F.lit(0).cast("long"), BITS
    for low, high in order:
        at -= high - low
        mask = (1 << (high - low)) - 1
        out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(value, low).bitwiseAND(F.lit(mask)), at))
    return out, sum(bounds[i][1] - bounds[i][0] for i in first)


def trie_links(values: np.ndarray, groups: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` within ``max_bits``, for subtrees joined with themselves.

    ``values`` are distinct and sorted within each group; ``groups`` holds the first
    position of each group and the end.  The lowest ``depth`` bits are compared.  A node
    is a range of positions.  Only ``FRONTIER`` node pairs are widened at a time.
    """
    lo, hi = groups[:-1], groups[1:]
    many = hi - lo > 1
    start = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), dtype=np.int64)])
    stack = [(depth, start)]
    zeros = {}
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        if not pairs.shape[1]:
            continue
        if level == 0:
            yield pairs[0], pairs[2]
            continue
        bit = level - 1
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        count = zeros[bit]
        a, b, c, d, diff = pairs
        m, n = a + count[b] - count[a], c + count[d] - count[c]
        own = a == c
        both = np.stack([a, m, c, n, diff]), np.stack([m, b, n, d, diff])
        apart = np.stack([a, m, n, d, diff + 1]), np.stack([m, b, c, n, diff + 1])[:, ~own]
        step = np.concatenate([*both, *apart], axis=1)
        alive = (step[0] < step[1]) & (step[2] < step[3]) & (step[4] <= max_bits)
        alive &= (step[0] != step[2]) | (step[1] - step[0] > 1)
        stack.append((bit, step[:, alive]))


def _linked(batches: Iterator[pa.RecordBatch], depth: int, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Join whole groups of (part, ordered, fingerprint) rows; emit each linked row with its group's root."""

    def join(part: np.ndarray, ordered: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        key = ordered >> np.uint64(depth)
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (part[1:] != part[:-1])]))
        groups = np.concatenate([first, [len(key)]])
        root = np.arange(len(key))
        for a, b in trie_links(ordered, groups, depth, max_bits):
            root = local_roots(len(key), np.concatenate([a, np.arange(len(key))]), np.concatenate([b, root]))
        linked = root != np.arange(len(key))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, ordered, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        columns = [part, ordered.view(np.uint64), prints]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        key = columns[1] >> np.uint64(depth)
        last = np.flatnonzero((key != key[-1]) | (columns[0] != columns[0][-1]))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield join(*[c[:cut] for c in columns])
        held = [c[cut:] for c in columns]
    if held is not None:
        yield join(*held)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` of each other.

    Fingerprints that are near each other within one node are linked to one of them,
    not pair by pair; what the links connect is the same.
    """
    bounds = _block_bounds(max_bits + 2)
    tables, widths = [], set()
    for i, pair in enumerate(combinations(range(len(bounds)), 2)):
        ordered, width = _reordered(F.col("fingerprint"), pair, bounds)
        widths.add(width)
        tables.append(F.struct(F.lit(i).alias("part"), ordered.alias("ordered"), F.col("fingerprint")))
    shared = min(widths)
    depth = BITS - shared
    spread = (
        prints.select("fingerprint")
        .distinct()
        .select(F.explode(F.array(*tables)).alias("t"))
        .select("t.*")
        .repartition("part", F.shiftrightunsigned("ordered", depth))
        .sortWithinPartitions("part", F.shiftrightunsigned("ordered", depth), "ordered")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _linked(batches, depth, max_bits)

    return spread.mapInArrow(run, "a long, b long")


def near_duplicates(rows: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row.

    ``component_id`` is the smallest key reachable over fingerprints that differ in
    ``max_bits`` bits or fewer.  Equal fingerprints are one node, so copies cost one
    row each however many there are.  Null and empty texts share fingerprint 0 and
    link like any others; repeated rows keep a row each; an empty input gives an
    empty result.  ``key`` is a long; rows with a null key take part in links and do
    not name a component unless all its keys are null.
    """
    prints = stored(with_fingerprint(rows.select(key, text), text, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("__least"))
    nodes = stored(nodes, "distinct-fingerprints")
    roots = connected_components(fingerprint_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("__least").alias("component_id"))
    return prints.join(placed.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )
