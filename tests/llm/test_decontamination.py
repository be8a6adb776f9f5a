"""Benchmark passages in documents against a plain window search."""

from __future__ import annotations

import random
import re
from collections import Counter

from possum.llm import decontamination
from possum.llm.decontamination import with_benchmark_matches, without_benchmark_items


def grams(words: list[str], n: int = 5) -> list[tuple]:
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def contained(text: str | None, items: dict[str, str | None]) -> set[str]:
    words, found = re.findall(r"[^\W_]+", (text or "").lower()), set()
    for name, item in items.items():
        want = grams(re.findall(r"[^\W_]+", (item or "").lower()))
        for i in range(len(words) - len(want) - 3 if want else 0):
            have = grams(words[i:i + len(want) + 4])
            shared = sum((Counter(have) & Counter(want)).values())
            if shared / (2 * len(want) - shared) >= 0.8:
                found.add(name)
    return found


def test_equals_a_plain_window_search(spark, monkeypatch):
    rng = random.Random(11)
    made = lambda n: [rng.choice("the of and to in".split()) if rng.random() < 0.3 else f"w{rng.randrange(900)}" for _ in range(n)]
    items = {str(i): " ".join(made(rng.choice([3, 6, 30, 60, 90]))) for i in range(40)} | {"n": None, "e": "", "same": "a a a a a a a a a"}
    texts = [None, "", "a a a a a a a a a a"]
    for i in range(80):
        body = made(rng.randrange(0, 200))
        passage = items[str(rng.randrange(40))].split()
        for _ in range(i % 4):
            passage[rng.choice([0, 1, -1, len(passage) // 2])] = "edit"
        at = rng.randrange(len(body) + 1)
        body[at:at] = [w.upper() + rng.choice(["", ",", "."]) for w in passage]
        texts.append(" ".join(body))
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    docs = spark.createDataFrame([(t, i, "m") for i, t in enumerate(texts)], "text string, doc_id long, matches string")
    want = {i: contained(t, items) for i, t in enumerate(texts)}
    assert sum(map(bool, want.values())) > 30
    for size in (decontamination.PART_BYTES, 2000):
        monkeypatch.setattr(decontamination, "PART_BYTES", size)
        monkeypatch.setattr(decontamination, "STRETCH", size % 50 + 3)
        monkeypatch.setattr(decontamination, "COMPARED_AT_ONCE", size % 50 + 3)
        got = with_benchmark_matches(docs, bench).collect()
        assert {r.doc_id: {m.item_id for m in r.matches} for r in got} == want
    clean = without_benchmark_items(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i in want if not want[i]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    bench = spark.createDataFrame([("1", "a b c d e f g")], "item_id string, text string")
    assert without_benchmark_items(docs, bench.limit(0)).count() == 1
    assert without_benchmark_items(docs.limit(0), bench).count() == 0
    assert without_benchmark_items(docs, bench).count() == 0
