"""Clustering against a version that compares every vector with every centroid in plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from gasledger.llm.clusters import candidates, cluster_vectors, hilbert_keys, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector string, id string"


def by_hand(rows, width, clusters, rounds):
    """{id: (cluster, distance)} and the centroids; ids must be unique."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted((k for k in kept if k is not None), key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in order[:clusters]]

    def assign():
        found = {}
        for i, v in kept.items():
            squares = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = (squares.index(min(squares)), min(squares))
        return found

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [kept[i] for i, (c, _) in found.items() if c == k]
            if members:
                centroids[k] = [sum(axis) // len(members) for axis in zip(*members)]
    return assign(), centroids


def groups(n, width, seed):
    """Float vectors around eight centres, a third of them equal."""
    random = np.random.default_rng(seed)
    x = random.normal(size=(8, width))[random.integers(0, 8, n)] + 0.05 * random.normal(size=(n, width))
    x[: n // 3] = x[0]
    return x.astype(np.float32)


def test_clusters_equal_plain_arithmetic(spark):
    width = 6
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(groups(700, width, 1))]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 5), (1003, [None] + [1.0] * 5), (1004, [float("nan")] * 6),
             (1005, [float("-inf")] * 6), (1006, [0.0] * 6), (None, [0.5] * 6)]
    given = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    found = cluster_vectors(given, width=width, clusters=12, rounds=3).collect()
    expected, centroids = by_hand(rows, width, 12, 3)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]]
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())


def test_repeated_rows_few_vectors_and_empty_tables(spark):
    given = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id bigint, embedding array<double>")
    found = cluster_vectors(given, width=2, clusters=40)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    assert cluster_vectors(given.limit(0), width=2).collect() == []
    assert cluster_vectors(given, width=3).collect() == []


def test_very_large_components_stay_exact(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [200000.0, 1.0]), (4, [200000.0, 2.0])]
    given = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["id"]: r["distance"] for r in cluster_vectors(given, width=2, clusters=4, rounds=1).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 4: 0}


@pytest.mark.parametrize("bits", [1, 3])
def test_curve_visits_every_cell_by_single_steps(bits):
    side = np.arange(1 << bits)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits)
    order = np.lexsort(keys.T[::-1])
    assert len(np.unique(keys, axis=0)) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_boxes_leave_few_candidates_among_groups_and_lose_none():
    x = np.floor(groups(20_000, 16, 3) * 256).astype(np.int64)
    centroids = x[-40:]
    cells = ((x + 2048) << 4) // 4097
    x = x[np.lexsort(hilbert_keys(cells, 4).T[::-1])]
    left = [len(candidates(x[k : k + 256], centroids)) for k in range(0, len(x), 256)]
    assert np.mean(left) < 20
    squares = ((x[:, None] - centroids[None]) ** 2).sum(2)
    cluster, distance = nearest(x, centroids)
    assert (cluster == squares.argmin(1)).all() and (distance == squares.min(1)).all()
