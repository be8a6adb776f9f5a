"""Byte-level BPE against the tokenizers library, and joins at arbitrary cuts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from possum.llm import bpe

PARTS = ["the", " ", "  ", "\n", "\t ", "'s", "'re", "'", "!", "!!", "é", "日本", "\U0001f600", "12", "345", "a", "aa", "abc", "ing", " ", "<|endoftext|>", "A", "_", "\x1c"]


def made(rng: random.Random, parts: list[str], n: int) -> str:
    return "".join(rng.choice(parts) for _ in range(n))


def test_joined_pieces_equal_the_whole_text():
    rng = random.Random(9)
    tokenizer = bpe.open_tokenizer(bpe.tokenizer_file("byte_bpe_50k.json"))
    library = Tokenizer.from_file(tokenizer.path)
    for n in range(1500):
        parts = [p for p in rng.sample(PARTS, rng.randrange(1, 9)) if p != "<|endoftext|>"] or ["a"]
        text = made(rng, parts, rng.randrange(2, 300))
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        cuts = sorted({0, len(text), *(rng.randrange(len(text)) for _ in range(rng.randrange(1, 5)))})
        got = tokenizer.join_all([tokenizer.encode(text[a:b]) for a, b in zip(cuts, cuts[1:])])
        assert got.tolist() == want.tolist(), (text, cuts)


def test_encodes_like_the_library_and_decodes_back(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 500)
    rng = random.Random(4)
    texts = [None, ""] + [made(rng, PARTS, rng.choice([1, 20, 900])) for _ in range(60)] + ["x" * 3000, "x" * 3000]
    df = spark.createDataFrame([(i % 61, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    tokenizer, library = bpe.open_tokenizer(path), Tokenizer.from_file(path)
    got = bpe.encode_texts(df, tokenizer).withColumn("text", bpe.decode_ids(tokenizer)).collect()
    want = [(i % 61, library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(want)
    assert sorted(r.text for r in got) == sorted(library.decode(ids, skip_special_tokens=False) for _, ids in want)
    assert bpe.encode_texts(df.limit(0), tokenizer).count() == 0
