"""Token files: exact round trips, checkpoints, checksums and document offsets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from possum.llm import token_files as files
from possum.llm.bpe import tokenizer_file


@pytest.mark.parametrize("n,v", [(1, 1), (5, 3), (2049, 1), (70_000, 40_000), (300_000, 60)])
def test_segments_decode_whole_and_by_stretches(n, v, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_TOKENS", 1 << 17)
    monkeypatch.setattr(files, "CHECKPOINT_STEPS", 16)
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), v).astype(np.uint32) * np.uint32(70_001)
    data = files.encode_segment(ids)
    segment = files.Segment(data)
    assert (segment.decode() == ids).all()
    last = segment.blocks[0][3]
    tail = segment.stretch(0, len(last) - 1)
    assert (tail == ids[:1 << 17][last[-1][0] * files.LANES:]).all()
    if n > 50_000:
        broken = bytearray(data)
        middle = len(data) // 2
        broken[middle:middle + 400] = bytes(400)
        with pytest.raises(ValueError):
            files.Segment(bytes(broken)).decode()


def test_scaled_counts_keep_every_token():
    rng = np.random.default_rng(0)
    for size in (1, 2, 100, 3000):
        counts = rng.zipf(1.2, size).astype(np.int64) % 10**9 + 1
        scaled = files.scale_counts(counts, 12)
        assert scaled.sum() == 4096 and scaled.min() >= 1
    assert len(files.Segment(files.encode_segment(np.zeros(0, np.uint32))).decode()) == 0


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    parts = ["The", "the", " ", "  ", "\n", "don't", "É", "ß", "12", "!?", "日本", "\x1c", " ", "Σ", "<|endoftext|>"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(120)]
    rows = [(1000 - i * 3, t, 0) for i, t in enumerate(texts)] + [(1000, "twice", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    path = tokenizer_file("word_bpe_49k.json")
    files.write_token_files(df, str(tmp_path / "ids"), path, 1)
    got = files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    want = sorted((i, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    found = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(found) == want and [i for i, _ in found] == [i for i, _ in want]
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in found])[:-1].tolist()
    files.write_token_files(df.limit(0), str(tmp_path / "none"), path, 1)
    assert files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_have_the_ids_of_the_library(name):
    path = tokenizer_file(name)
    texts = [
        "", " ", "Don'T we'RE ''s x'll9 S'd d'd", "<|endoftext|>abc<|ENDOFTEXT|> a<|startoftext|>", "\u00c9\u0301 x \u0301b",
        "\u0130st. \u03a3\u0391\u03a3", "\u00d7\u00f7 \u00aa \u00b5m \u00df \u1e9e", "a\x1cb \x1f", "\x85a\u180eb\u200bc", "1\u00bd2\u00b2",
        "\u00c0\u00d6\u00d8\u00de'S 2024-01", "\u201cquoted\u201d plain, text", "x" * 5000 + " y",
    ]
    library = Tokenizer.from_file(path)
    want = [library.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = files.text_encoder(path)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
