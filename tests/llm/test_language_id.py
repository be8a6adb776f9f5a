"""Code lengths against a plain coder, and accuracy on held-out texts."""

from __future__ import annotations

import os
from collections import Counter
from math import log2

import numpy as np
from pyspark.sql import functions as F

from possum.llm.language_id import identify_language, keep_known_languages, train_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def plain_bits(training: list[str], text: str) -> float:
    """Code length by walking the contexts byte by byte."""
    counts: dict[bytes, Counter] = {}
    for t in training:
        data = b"\n\n\n" + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                counts.setdefault(data[i - k:i], Counter())[data[i]] += 1
    bits, data = 0.0, b"\n\n\n" + text.encode()
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            if seen := counts.get(data[i - k:i]):
                if data[i] in seen:
                    bits += log2((seen.total() + len(seen)) / seen[data[i]])
                    break
                bits += log2((seen.total() + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_coder(spark):
    rows = [(1, "the cat sat on the mat", "en", ""), (2, "the rat", "en", ""), (3, "die Katze saß auf der Matte", "de", ""), (4, None, "de", ""), (5, "x", None, "")]
    model = train_languages(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["de", "en"]
    texts = ["the mat", "", "ßß der", "z"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0] + [len(t.encode()) for t in texts])
    training = {"en": [r[1] for r in rows[:2]], "de": [rows[2][1]]}
    want = [[plain_bits(training[g], t) for g in model.languages] for t in texts]
    assert np.allclose(model.code_lengths(data, bounds), want, atol=1e-3)


def test_odd_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "le chat", "fr", "s"), (2, None, "fr", None), (3, "", None, None), (4, "12 34", "en", None)], SCHEMA)
    model = train_languages(df)
    got = [tuple(r.found)[:2] for r in df.withColumn("found", identify_language(df, model)).collect()]
    assert got[0][0] == "fr" and 0 < got[0][1] <= 1 and got[1:] == [("und", 0.0)] * 3
    kept = keep_known_languages(df, model)
    assert kept.columns == df.columns and [r.doc_id for r in kept.collect()] == [1]
    nobody = train_languages(df.limit(0))
    assert df.select(identify_language(df, nobody).alias("found")).where("found.lang = 'und'").count() == 4
    assert keep_known_languages(df.limit(0), model).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held), texts_per_language=200)
    unseen = docs.where(held & F.col("text").rlike(r"\p{L}"))
    right = unseen.where(identify_language(unseen, model)["lang"] == F.col("lang")).count()
    assert right >= 0.98 * unseen.count()
    assert keep_known_languages(docs, model).count() >= 0.98 * docs.count()
