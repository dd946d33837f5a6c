"""Operators on embeddings, against all pairs."""

import numpy as np
import pytest

from tickbars.llm import cover, nearest
from tickbars.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Random directions, near copies, one vector that fills a third of the rows, and odd rows."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 40, 200)] + rng.normal(scale=0.12, size=(200, 16))
    chain = [np.cos(a) * base[0] / np.linalg.norm(base[0]) + np.sin(a) * np.eye(16)[3] for a in np.arange(0, 1.4, 0.3)]
    rows = [*base, *near, *chain, *[base[1]] * 250]
    return [r.tolist() for r in rows]


ODD = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [float("inf")] + [0.0] * 15]


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors, *ODD])], SCHEMA)


@pytest.mark.parametrize(("block", "pivots"), [(8192, 1024), (64, 1024), (32, 3)])
def test_links_and_components_match_all_pairs(spark, vectors, monkeypatch, block, pivots):
    monkeypatch.setattr(cover, "BLOCK", block)
    monkeypatch.setattr(cover, "PIVOTS", pivots)  # with few, large cells get pivots of their own
    found = {r["vec_id"]: r for r in cover.near_duplicates(_frame(spark, vectors)).collect()}
    rows = np.array(vectors)
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    linked = rows @ rows.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    while True:
        spread = np.array([min(label[i], label[linked[i]].min(initial=label[i])) for i in range(len(rows))])
        if (spread == label).all():
            break
        label = spread
    assert len(found) == len(vectors) + len(ODD)
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum(), label[i])
        assert found[i]["kept"] == (label[i] == i)
    for i in range(len(rows), len(found)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


@pytest.mark.parametrize("small", [False, True])
def test_nearest_neighbours_reach_the_recall(spark, vectors, monkeypatch, small):
    if small:  # leaves are split again, and rows and queries of a leaf cut into parts
        for name, value in {"LEAF": 10, "LEAF_SAMPLE": 8, "BLOCK": 16, "ASKED": 8}.items():
            monkeypatch.setattr(nearest, name, value)
    frame = _frame(spark, vectors)
    found = nearest.nearest_neighbours(frame, frame.where("vec_id % 5 = 0"), k=10).orderBy("query_id", "rank").collect()
    rows = np.array(vectors)
    hits = total = 0
    for q in range(0, len(rows), 5):
        own = [r for r in found if r["query_id"] == q]
        scores = (rows * rows[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(len(rows)), -scores))[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], scores[[r["vec_id"] for r in own]], rtol=0, atol=1e-12)
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
        hits += len({r["vec_id"] for r in own} & set(want.tolist()))
        total += 10
    assert hits / total >= 0.9
    assert {r["query_id"] for r in found} == set(range(0, len(rows), 5))


def test_a_split_tree_files_rows_in_smaller_leaves(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(40, 8))[rng.integers(0, 40, 4000)] + rng.normal(scale=0.1, size=(4000, 8))
    tree = nearest.fit_tree(rows[:50], leaf_rows=25)
    before = tree.file(rows)
    schema = "vec_id long, vector array<double>, leaf int"
    filed = spark.createDataFrame([(i, r.tolist(), int(n)) for i, (r, n) in enumerate(zip(rows, before))], schema)
    assert not nearest.split_large_leaves(tree, filed, 4000)
    assert nearest.split_large_leaves(tree, filed, 200)
    after = tree.file(rows)
    assert np.bincount(after).max() < 500 < np.bincount(before).max()
    assert sorted(tree.visits(rows[0])) == list(range(tree.leaves))
    # Splitting keeps old leaves whole: each new leaf lies within one of them.
    assert all(len(set(before[after == leaf])) == 1 for leaf in set(after))


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cover.near_duplicates(empty).collect() == []
    assert nearest.nearest_neighbours(empty, empty).collect() == []
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (5, [0.5, 0.5], 1)], SCHEMA)
    found = nearest.nearest_neighbours(two, two).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == [(0, 5, 0.5), (5, 0, 0.5)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 300)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in [*range(200, 300), 999]}}
