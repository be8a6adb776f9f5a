"""Hard negatives against all pairs."""

from __future__ import annotations

import random
from math import floor, isfinite

from pyspark.sql import functions as F

from possum.llm import hard_negatives


def plain(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    good = {
        i: (label, [floor(256 * x) for x in v]) for i, v, label in rows
        if None not in (i, label) and v and all(x is not None and isfinite(x) for x in v)
    }
    out = []
    for a in sorted(i for i in good if i % 10 == 0):
        label, vector = good[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in good.items() if i != a and len(v) == len(vector))
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(n, j) for n, j, own in scored if own != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(hard)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    for name, size in (("BLOCK_ROWS", 60), ("GROUP_ROWS", 8), ("CELLS_AT_ONCE", 200)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0.4 * (i % 4), 1) for _ in range(5)], i % 4) for i in range(260)]
    rows += [(i, rows[33][1], i % 3) for i in range(260, 330)]
    rows += [(i, [0.0] * 5, i % 2) for i in range(330, 345)]
    rows += [(400, None, 1), (410, [], 1), (420, [None] * 5, 1), (430, [float("nan")] * 5, 1), (440, [float("inf")] * 5, 0), (None, [1.0] * 5, 0)]
    rows += [(450, [1.0] * 5, None), (460, [1.0, 2.0], 0), (461, [1.0, 2.0], 0), (462, [0.5, 1.0], 1), rows[10], rows[11], (-20, [2.0] * 5, 3)]
    df = spark.createDataFrame([(i, v, own, 1) for i, v, own in rows], "vec_id long, embedding array<float>, label int, score int")
    exact = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    want = plain(exact, 3, 4)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_beyond_floating_point_stay_exact():
    left, right = [[2**40 + 1, 3]], [[2**20 + 1, 5], [1, 1]]
    got = hard_negatives._products(*(hard_negatives.np.array(m) for m in (left, right)))
    assert got.tolist() == [[(2**40 + 1) * (2**20 + 1) + 15, 2**40 + 4]]
