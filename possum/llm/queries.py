"""One job per operator over a folder of tables, with the settings used in production.

Each function takes a Spark session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, works on
every row and whole text, and returns its full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.bpe import decode_ids, encode_texts, open_tokenizer, tokenizer_file
from possum.llm.decontamination import with_benchmark_matches
from possum.llm.exact_dedup import exact_copies
from possum.llm.language_id import UNDETERMINED, identify_language, train_languages
from possum.llm.repeated_text import remove_repeats
from possum.llm.secret_scan import KINDS, secret_spans
from possum.llm.session import prepare_for_texts
from possum.llm.simhash_dedup import near_duplicates
from possum.llm.token_files import read_token_files, write_token_files
from possum.llm.toxicity import draw_labelled, toxicity_score, train_toxicity
from possum.llm.url_rules import Rule, judge_urls
from possum.llm.vector_search import top_k
from possum.session import workspace
from possum.sources.tables import read_table

SITE_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow")]
END_OF_DOCUMENT = 1
TOXIC = 0.7


def fold_of(id_column: str, folds: int) -> Column:
    """Fixed fold of a row, by the checksum of its id, for holding rows out of training."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the fourth is held out."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl keeps each page, judged by its address alone."""
    pages = read_table(prepare_for_texts(spark), folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document contains, with the best matching window of each."""
    docs, items = (read_table(prepare_for_texts(spark), folder, name) for name in ("documents", "benchmark"))
    found = with_benchmark_matches(docs.select("doc_id", "text"), items)
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def token_file_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as token files and report each one as read back from them."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    target = workspace(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(docs, target, tokenizer_file("word_bpe_49k.json", tokenizer_folder), END_OF_DOCUMENT)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because a passage of 35 words occurs elsewhere, and a digest of the rest."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    return remove_repeats(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labelled ones."""
    docs, labels = (read_table(prepare_for_texts(spark), folder, name) for name in ("documents", "labels"))
    held_out = fold_of("doc_id", 3) == 1
    model = train_toxicity(draw_labelled(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near-duplicates it belongs to."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    return near_duplicates(docs, shingle=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and digest of every document, and a digest of the text decoded from the tokens."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    tokenizer = open_tokenizer(tokenizer_file("byte_bpe_50k.json", tokenizer_folder))
    return encode_texts(docs, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(tokenizer), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(prepare_for_texts(spark), folder, "embeddings")
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and digest of the known forms, and the places of all."""
    docs = read_table(prepare_for_texts(spark), folder, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_copies(read_table(prepare_for_texts(spark), folder, "documents"))
