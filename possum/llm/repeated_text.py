"""Remove passages that occur more than once anywhere in a corpus.

Seed and extend on word sequences. Every window of ``window`` words picks one
seed, its run of ``seed`` words with the smallest hash; equal windows pick
equal seeds, so only texts that share a seed can share a window. Neighbouring
windows with the same seed form one stretch, the seed extended both ways as
far as its windows reach.

1. Stretches that occur twice or more are repeats as a whole. They are counted
   by seed and hash, so thousands of copies meet as one row per task.
2. A repeat that ends inside a stretch leaves that stretch unlike its
   partners. Only for seeds that lead to several different stretches, one
   specimen of each is cut into single windows, and those are matched.
3. Each text drops the words that its repeated windows cover.

No pairs of documents are formed, so the work grows with the text, not with
the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.components import settle
from possum.llm.words import WORD_BASE, RunHash, row_key, slices, words_of

OTHER_BASE = 0xC2B2AE3D27D4EB4D


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _stretches(window: int, seed: int):
    """Per text: its seeds with the run of windows that chose each, and hashes of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                keys = batch["row"].slice(at, len(texts))
                at += len(texts)
                words = words_of(texts)
                if len(words.hashes) < window:
                    continue
                sums = RunHash(words.hashes, WORD_BASE)
                grams = np.arange(len(words.hashes) - seed + 1)
                seeds = sums.runs(grams, grams + seed)
                reach = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
                chosen = reach.argmin(axis=1) + np.arange(len(reach))
                owner = np.searchsorted(words.first, np.arange(len(reach)), "right") - 1
                inside = np.arange(len(reach)) + window <= words.first[owner + 1]
                start = np.flatnonzero(inside)
                if not len(start):
                    continue
                breaks = np.ones(len(start), dtype=bool)
                breaks[1:] = (chosen[start[1:]] != chosen[start[:-1]]) | (owner[start[1:]] != owner[start[:-1]])
                first = start[breaks]
                count = np.diff(np.append(np.flatnonzero(breaks), len(start)))
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(owner[first])),
                        pa.array((first - words.first[owner[first]]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        _signed(seeds[chosen[first]]),
                        _signed(sums.runs(first, first + count + window - 1)),
                    ],
                    names=["row", "start", "windows", "seed", "stretch"],
                )

    return run


def _windows(window: int):
    """The single windows of each listed stretch, with two hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                part = batch.slice(at, len(texts))
                at += len(texts)
                words = words_of(texts)
                listed = part["open"]
                owner = np.repeat(np.arange(len(texts)), listed.value_lengths().to_numpy(zero_copy_only=False))
                flat = listed.flatten()
                start = flat.field("start").to_numpy().astype(np.int64)
                count = flat.field("windows").to_numpy().astype(np.int64)
                which = np.repeat(np.arange(len(start)), count)
                inner = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                local = start[which] + inner
                begin = words.first[owner[which]] + local
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"].take(pa.array(owner[which])),
                        pa.array(local.astype(np.int32)),
                        flat.field("known").take(pa.array(which)),
                        _signed(RunHash(words.hashes, WORD_BASE).runs(begin, begin + window)),
                        _signed(RunHash(words.hashes, OTHER_BASE).runs(begin, begin + window)),
                    ],
                    names=["row", "start", "known", "window", "check"],
                )

    return run


def _cutter(window: int):
    """Drop the words that a text's repeated windows cover."""

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, runs in zip(texts, repeats):
            words = (text.as_py() or "").encode().split()
            totals.append(len(words))
            runs = runs.values
            if runs is not None and len(runs):
                start = runs.field("start").to_numpy()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + runs.field("windows").to_numpy() + window - 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                words = [w for w, keep in zip(words, stays.tolist()) if keep]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept_text"],
        )

    return cut


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, seed: int = 8) -> DataFrame:
    """Whole texts without the words of any passage that occurs twice.

    Words are runs without ASCII white space, compared unchanged. A word goes
    if one of the ``window`` consecutive words around it also starts at any
    other place, in the same document or another; all copies go alike.
    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept_text`` (kept
    words joined by one space). A NULL or empty text has no words; a text of
    fewer than ``window`` words keeps all; rows that repeat an id and text are
    copies of each other, and each gets its own result row. An empty table
    gives an empty result; other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        row_key(id_column, text_column).alias("row"),
    ).where("row is not null")
    found = texts.select("row", "text").mapInArrow(
        _stretches(window, seed), "row binary, start int, windows int, seed long, stretch long"
    )
    kinds = found.groupBy("seed", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.xxhash64("row", "start")).alias("specimen")
    )
    several = kinds.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    worth = kinds.join(several, "seed", "left").where("copies > 1 or kinds > 1")
    # Read twice below; written once, it spares another pass over all texts.
    marked = settle(
        found.join(worth, ["seed", "stretch"])
        .withColumn("open", F.col("kinds").isNotNull() & (F.xxhash64("row", "start") == F.col("specimen")))
        .where("copies > 1 or open")
        .select("row", "start", "windows", F.expr("copies > 1").alias("known"), "open")
    )
    opened = marked.where("open").groupBy("row").agg(F.collect_list(F.struct("start", "windows", "known")).alias("open"))
    # The same columns and rows as in the last join, so that Spark shuffles the texts once for both.
    singles = texts.join(opened, "row").mapInArrow(
        _windows(window), "row binary, start int, known boolean, window long, check long"
    )
    shared = singles.groupBy("window", "check").agg(F.count("*").alias("places"), F.min("known").alias("known"))
    late = (
        singles.where("not known")
        .join(shared.where("places > 1 and not known").select("window", "check"), ["window", "check"])
        .select("row", "start", F.lit(1).alias("windows"))
    )
    repeats = (
        marked.where("known").select("row", "start", "windows").unionByName(late)
        .groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    )
    result = _cutter(window)(F.col("text"), F.col("repeats"))
    return texts.join(repeats, "row", "left").select("id", result.alias("cut")).select(
        F.col("id").alias(id_column), "cut.n_words", "cut.n_removed", "cut.kept_text"
    )
