"""Top-k search against all inner products."""

from __future__ import annotations

import random
from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from possum.llm import vector_search


def plain(rows: list[tuple], k: int) -> list[tuple]:
    good = {i: [floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in good if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return out


def test_equals_all_inner_products(spark, monkeypatch):
    for name, size in (("CELL_ROWS", 40), ("BLOCK_ROWS", 30), ("GROUP_ROWS", 9)):
        monkeypatch.setattr(vector_search, name, size)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(i % 3, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[20][1]) for i in range(300, 360)]
    rows += [(400, None), (410, []), (420, [1.0, None] * 3), (430, [float("nan")] * 6), (440, [float("inf")] * 6), (None, [1.0] * 6), (450, [1.0, 2.0]), rows[10]]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    got = vector_search.top_k(df, F.col("vec_id") % 10 == 0, k=4)
    assert sorted(map(tuple, got.collect())) == plain(exact, 4)
    assert vector_search.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_negative_ids_are_found(spark):
    rows = [(i * 10 - 55 if i % 2 else -i * 10, [float(i % 7), float(i % 5), 1.0]) for i in range(30)] + [(-1, [9.0, 9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.top_k(df, F.col("vec_id") % 10 == 0, k=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 4)


def clustered(rng: np.random.Generator) -> np.ndarray:
    return np.round(np.repeat(rng.normal(size=(20, 8)) * 1000, 50, axis=0) + rng.normal(size=(1000, 8)) * 5)


def test_nodes_cover_their_points_and_keep_apart():
    points = clustered(np.random.default_rng(2))
    stack, inner = [vector_search.cover_tree(points, 32)], 0
    while stack:
        node = stack.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            inner += 1
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            centres = np.stack([c.centre for c in node.children])
            apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[np.triu_indices(len(centres), 1)]
            assert (centres[0] == node.centre).all() and (apart > node.radius / 2).all()
            assert max(c.radius for c in node.children) <= node.radius / 2
        stack += node.children
    assert inner > 1


def test_far_nodes_are_never_compared(monkeypatch):
    points, ids = clustered(np.random.default_rng(2)), np.arange(1000)
    compared = []
    offer = vector_search._Best.offer
    monkeypatch.setattr(vector_search._Best, "offer", lambda self, rows, near: (compared.append(len(rows) * len(near)), offer(self, rows, near)))
    scores, found = vector_search.search(points[:40], ids[:40], points, ids[:, None], 3)
    products = points[:40] @ points.T
    products[ids[:40], ids[:40]] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, products.shape), -products), axis=1)[:, :3]
    assert (found == order).all() and (scores == np.take_along_axis(products, order, axis=1)).all()
    assert sum(compared) < products.size / 4
