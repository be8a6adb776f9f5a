"""The cleaning pipeline over a small made-up folder with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    item, copied = text(30), text(80)
    # The credential is made up for the test.
    texts = [text(60), copied, copied, text(40) + " " + item, text(30) + " token = abcdef0123456789abcdef", None, "12 34", text(50)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, str(tmp_path)).write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert left.dtypes == docs.dtypes
        if name == "secrets":
            assert "abcdef0123456789" not in left.where("doc_id = 4").first().text
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 4, 7]
