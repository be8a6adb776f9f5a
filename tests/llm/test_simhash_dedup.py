"""SimHash components against all pairs on small tables."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from possum.llm import simhash_dedup
from possum.llm.components import connected_components


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [words[i:i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: dict[int, int], radius: int) -> dict[int, int]:
    name = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for i in nodes:
            low = min(name[j] for j in nodes if (nodes[i] ^ nodes[j]).bit_count() <= radius)
            if low < name[i]:
                name[i], changed = low, True
    return name


def test_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BUCKET_ROWS", 8)
    monkeypatch.setattr(simhash_dedup, "SLOT_ROWS", 16)
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "É one two three"]
    for _ in range(25):
        words = [f"W{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    df = spark.createDataFrame([(i + 5, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint double")
    prints = {i + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = simhash_dedup.near_duplicates(df.repartition(3)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    want = plain_components(prints, 4)
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash_dedup.keep_one_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "x y z q"), (4, "x y z q"), (None, "x y z q")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash_dedup.near_duplicates(df).collect()
    assert len(got) == 5 and {r.component_id for r in got} == {None, 4}
    assert sorted((r.doc_id or 0, r.text) for r in simhash_dedup.keep_one_each(df).collect()) == [(0, "a b c"), (4, "x y z q")]
    assert simhash_dedup.near_duplicates(df.limit(0)).count() == 0


def test_bit_planes_equal_population_counts():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 150, dtype=np.uint64)
    values[40:90] = values[7] ^ (np.uint64(1) << rng.integers(0, 63, 50, dtype=np.uint64))
    near = np.unpackbits(simhash_dedup.near_matrix(values, 2).view(np.uint8), axis=1, bitorder="little")
    assert (near[:, :150] == (np.bitwise_count(values[:, None] ^ values) <= 2)).all() and not near[:, 150:].any()


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}
