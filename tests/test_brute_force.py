"""Queries without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import json
import os
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from possum.operators import baskets, quality, sketches


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _records(body: str, name: str) -> list[dict]:
    """Independent document parser: csv/json modules of the standard library."""
    if name.lower().endswith(".json"):
        doc = json.loads(body)
        if isinstance(doc, list):
            return [{k.strip().lower(): v for k, v in rec.items()} for rec in doc]
        cols = {k.strip().lower(): v for k, v in doc.items()}
        keys = sorted({r for c in cols.values() for r in c})
        return [{c: vals.get(r) for c, vals in cols.items()} for r in keys]
    reader = csv.reader(io.StringIO(body))
    header = [h.strip().lower() for h in next(reader)]
    return [dict(zip(header, rec)) for rec in reader if any(v.strip() for v in rec)]


def _brute_itemsets(item_lists, min_count):
    counts = Counter()
    for items in item_lists:
        s = sorted(set(items))
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_itemsets_rules_and_pairs_match_enumeration(spark):
    # Made-up baskets for the test: tickets T1..T8 with product keys a..e.
    baskets_rows = [
        ("T1", "a"), ("T1", "b"), ("T1", "c"), ("T2", "a"), ("T2", "b"), ("T3", "a"), ("T3", "c"),
        ("T4", "b"), ("T4", "c"), ("T5", "a"), ("T5", "b"), ("T5", "c"), ("T6", "d"), ("T7", "a"),
        ("T7", "b"), ("T8", "e"), ("T8", "e"),
    ]
    lines = spark.createDataFrame(baskets_rows, "sale_id string, product_key string")
    sales = spark.createDataFrame([(f"T{i}", False) for i in range(1, 9)] + [("T9", True)], "sale_id string, voided boolean")
    per_basket = defaultdict(list)
    for sid, pk in baskets_rows:
        per_basket[sid].append(pk)
    n = len(per_basket)
    brute = _brute_itemsets(per_basket.values(), 2)
    got = {tuple(r["items"]): (r["count"], r["support"]) for r in baskets.frequent_itemsets(sales, lines, 2 / n).collect()}
    assert {k: v[0] for k, v in got.items()} == brute
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in
             baskets.association_rules(sales, lines, 2 / n, 0.1).collect()}
    for z, cz in brute.items():
        if len(z) < 2:
            continue
        for y in z:
            x = tuple(i for i in z if i != y)
            conf = cz / brute[x]
            if conf >= 0.1:
                r = rules[(x, y)]
                assert r["confidence"] == pytest.approx(conf)
                assert r["lift"] == pytest.approx(conf / (brute[(y,)] / n))
    pairs = {(r["product_a"], r["product_b"]): r for r in baskets.product_pairs(sales, lines, 2).collect()}
    assert {k: r["tickets"] for k, r in pairs.items()} == {k: v for k, v in brute.items() if len(k) == 2}
    assert pairs[("a", "b")]["lift"] == pytest.approx(4 * n / (5 * 5))


def test_refund_chain_walk(spark):
    # Made-up chain: R3 refunds R2 refunds S1; C1 and C2 refund each other; M refunds a missing sale.
    data = [
        ("S1", None, False, dt.date(2025, 9, 1)), ("R2", "S1", True, dt.date(2025, 9, 2)),
        ("R3", "R2", True, dt.date(2025, 9, 3)), ("C1", "C2", True, dt.date(2025, 9, 4)),
        ("C2", "C1", True, dt.date(2025, 9, 5)), ("M", "GONE", True, dt.date(2025, 9, 6)),
        ("SELF", "SELF", True, dt.date(2025, 9, 7)),
    ]
    sales = spark.createDataFrame(data, "sale_id string, original_sale_id string, refunded boolean, date date")
    got = {r["sale_id"]: tuple(r)[1:] for r in quality.refund_chain_roots(sales, checkpoint=False).collect()}
    assert got["R3"] == ("S1", 2, False, dt.date(2025, 9, 1))
    assert got["R2"] == ("S1", 1, False, dt.date(2025, 9, 1))
    assert got["C1"] == ("C2", 1, True, dt.date(2025, 9, 5))
    assert got["M"] == (None, 0, False, None)
    assert got["SELF"] == (None, 0, True, None)
    assert "S1" not in got


def test_small_distinct_counts_are_exact(spark):
    df = spark.createDataFrame([(g, f"{g}-{i}") for g in range(1, 60) for i in range(g)], "g int, v string")
    got = {r["g"]: r["n"] for r in sketches.approx_distinct(df, ["g"], "v", 16, "n").collect()}
    assert got == {g: g for g in range(1, 60)}
