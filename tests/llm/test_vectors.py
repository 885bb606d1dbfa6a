"""Centroid clustering and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import centroids, negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, v string, cluster int, window int"


def table(spark, rows):
    """Vectors from (id, components, label) rows, with columns whose names could clash."""
    return spark.createDataFrame([(i, v, l, "v", 7, 7) for i, v, l in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    made = [(i, (np.round(draw.normal(size=6), 1) + i % 3).tolist(), i % 4) for i in range(300)]
    odd = [(400, None, 1), (401, [], 1), (402, [1.0] * 5, 1), (403, [1.0] * 5 + [None], 1), (404, [1.0] * 5 + [float("nan")], 1),
           (405, [1.0] * 5 + [float("-inf")], 1), (406, [1e30] * 6, 1), (None, [1.0] * 6, 1), (50, made[50][1], 3), (407, [0.0] * 6, None)]
    return made + odd


def usable(rows, labelled):
    return [(i, np.floor(np.array(v, float) * 8).astype(int), l) for i, v, l in rows
            if i is not None and v and len(v) == 6 and None not in v and np.isfinite(v).all() and max(v) < 1e9 and (l is not None or not labelled)]


@pytest.mark.parametrize("block", [1, 4, 6])
def test_clusters_equal_plain_rounds(spark, rows, block):
    found = centroids.cluster(table(spark, rows), count=5, rounds=3, dimensions=6, scale=8, block=block)
    known = usable(rows, False)
    x = np.array([v for _, v, _ in known])
    order = sorted(range(len(known)), key=lambda k: (hashlib.sha256(f"1:{known[k][0]}".encode()).hexdigest(), x[k].tolist()))
    centres = x[order[:5]]
    for _ in range(3):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[near == k].sum(0) // (near == k).sum() if (near == k).any() else centres[k] for k in range(5)])
    far = ((x[:, None] - centres) ** 2).sum(2)
    assert found.centroids.tolist() == centres.tolist()
    want = sorted((i, int(k), int(d)) for (i, _, _), k, d in zip(known, far.argmin(1), far.min(1)))
    assert sorted(map(tuple, found.members.collect())) == want
    told = centroids.with_inertia(found).collect()
    assert len(told) == len(want) and {r.inertia for r in told} == {int(far.min(1).sum())}
    for r in told:
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors_give_few_and_no_clusters(spark):
    two = table(spark, [(1, [0.0, 1.0], 0), (2, [3.0, 1.0], 0)])
    assert {r.distance for r in centroids.cluster(two, dimensions=2).members.collect()} == {0}
    assert centroids.with_inertia(centroids.cluster(two.limit(0))).collect() == []


def test_hard_negatives_equal_a_plain_search(spark, rows):
    got = negatives.mine(table(spark, rows), F.col("vec_id") % 10 == 0, positives=4, negatives=2, low=40, high=90, scale=8)
    known, want = usable(rows, True), set()
    first = {}
    for i, v, l in known:
        first.setdefault(i, set()).add(l)
    for i, v, l in known:
        if i % 10 or len(first[i]) > 1:  # an id with two labels is an anchor with either
            continue
        ranked = sorted((-int(v @ w), j, m) for j, w, m in known)
        for s, j, _ in [r for r in ranked if r[2] == l and r[1] != i][:4]:
            fits = [r for r in ranked if r[2] != l and 40 * -s <= 100 * -r[0] <= 90 * -s]
            want |= {(i, j, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(fits[:2])}
    assert len(want) > 100
    assert {tuple(r) for r in got.collect() if r.anchor_id != 50} == want
    assert negatives.mine(table(spark, rows[-1:]), F.col("vec_id") > 0).collect() == []


@pytest.mark.parametrize("dimensions, size", [(3, 50), (64, 300), (64, 200_000), (768, 4000)])
def test_residue_products_are_exact(dimensions, size):
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-size, size + 1, (40, dimensions)) for _ in range(2))
    a[0] = b[0] = size
    b[1] = -size
    moduli = negatives.primes(dimensions, dimensions * size * size)
    made = negatives.products(*([negatives.residues(x, p) for p in moduli] for x in (a, b)), moduli)
    assert (made == a @ b.T).all()


def test_anchors_in_several_groups_give_the_same(spark, rows, monkeypatch):
    mined = lambda: sorted(negatives.mine(table(spark, rows), F.col("vec_id") % 10 == 0, scale=8).collect())
    whole = mined()
    monkeypatch.setattr(negatives, "ANCHORS", 12)
    assert mined() == whole
