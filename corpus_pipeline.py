"""Clean a table of documents for training a language model, stage by stage.

Each stage takes a Spark session, the documents that the stage before it left
and the folder of the other tables, and returns a DataFrame. Between stages the
documents are written as Parquet and read again, so a lost executor or a
restart never repeats more than one stage. All stages but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.bpe import decode_ids, encode_texts, open_tokenizer, tokenizer_file
from possum.llm.decontamination import without_benchmark_items
from possum.llm.language_id import keep_known_languages, train_languages
from possum.llm.queries import fold_of
from possum.llm.secret_scan import mask_secrets
from possum.llm.session import prepare_for_texts
from possum.llm.simhash_dedup import keep_one_each
from possum.session import workspace
from possum.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus labels."""
    prepare_for_texts(spark)
    return keep_known_languages(docs, train_languages(docs.where(fold_of("doc_id", 4) != 2)))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    prepare_for_texts(spark)
    return keep_one_each(docs, shingle=4, radius=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    prepare_for_texts(spark)
    return without_benchmark_items(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    prepare_for_texts(spark)
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    prepare_for_texts(spark)
    tokenizer = open_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    return encode_texts(docs, tokenizer).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(decode_ids(tokenizer), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's ``documents`` and return what the last one made."""
    docs = read_table(spark, folder, "documents")
    made = workspace(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{made}/{name}")
        docs = spark.read.parquet(f"{made}/{name}")
    return docs
