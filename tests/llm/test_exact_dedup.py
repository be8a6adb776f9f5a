"""Exact copies against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from possum.llm import exact_dedup


@pytest.mark.parametrize("first_bytes, growth", [(2, 2), (32, 8)])
def test_equals_a_plain_grouping(spark, monkeypatch, first_bytes, growth):
    monkeypatch.setattr(exact_dedup, "FIRST_BYTES", first_bytes)
    monkeypatch.setattr(exact_dedup, "GROWTH", growth)
    rng = random.Random(4)
    texts = ["".join(rng.choice("aé") for _ in range(rng.randrange(9))) for _ in range(150)]
    long = "same beginning " * 700
    texts += [None, "", long + "a", long + "b", long + "a", long, "A", "a ", "a\n", "\x00", "\x00\x00"] + ["many copies of one text"] * 90
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    want = [
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, *_ in rows
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, part int").repartition(5)
    got = exact_dedup.exact_copies(docs)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_and_missing_ids(spark):
    rows = [(7, "x"), (7, "x"), (None, "x"), (7, "y"), (None, "z"), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_dedup.exact_copies(docs).collect()
    kept = sorted((r.doc_id or -1, r.group_size) for r in got if r.kept)
    assert len(got) == 6 and kept == [(-1, 2), (7, 1), (7, 3)]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0
