"""Removal of repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

from possum.llm.repeated_text import remove_repeats


def expected(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def test_equals_a_count_of_every_window(spark):
    rng = random.Random(5)
    made = lambda n, v: [f"w{rng.randrange(v)}é" for _ in range(n)]
    shared, common = made(60, 1000), made(12, 1000)
    texts = [None, "", "  \t\n ", " ".join(made(9, 50)), "a " * 200, "b a " * 40]
    for i in range(60):
        body = made(rng.randrange(0, 150), rng.choice([3, 2000]))
        if i % 3 == 0:
            at, start = rng.randrange(len(body) + 1), rng.randrange(30)
            body[at:at] = shared[start:start + rng.randrange(5, 40)]
        if i % 4 == 0:
            body += common
        texts.append(rng.choice([" ", "\n", "  "]).join(body))
    texts += [texts[10]] * 5
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(df, window=12, seed=4).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, 12)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"k{i}" for i in range(40))
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df).collect())
    assert got == [(0, 0, "")] + [(40, 40, "")] * 3
    assert remove_repeats(df.limit(0)).count() == 0
