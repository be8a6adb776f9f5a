"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts: how often each byte followed the
last three bytes, the last two, the last one, or any. A byte costs its code
length in the longest context the language has seen; a byte that is new there
pays for an escape and is coded in the next shorter context. After training
the statistics are frozen, so the exact code length of every (context, byte)
pair is tabulated once and a text's code length is a sum of look-ups. The
language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.words import buffer_of, slices

ORDER = 3
PAD = 10  # texts are read as if they followed line breaks
TABLE_BYTES = 64 << 20
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Frozen code lengths: ``cost[node[context], byte class, language]`` in bits."""

    languages: list[str]
    classes: np.ndarray
    node: np.ndarray
    cost: np.ndarray

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text of a buffer."""
        total = np.zeros((len(bounds) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            return total
        kinds = self.classes[data].astype(np.int32)
        context = np.zeros(len(data), np.int32)
        for back in range(ORDER, 0, -1):
            before = np.empty_like(kinds)
            before[back:] = kinds[:-back]
            starts = bounds[full][:, None] + np.arange(back)
            before[starts[starts < bounds[full + 1][:, None]]] = self.classes[PAD]
            context = context * self.cost.shape[1] + before
        total[full] = np.add.reduceat(self.cost[self.node[context], kinds], bounds[full], axis=0, dtype=np.float64)
        return total


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: every run of ORDER + 1 bytes, packed into an integer, with its count."""
    for batch in batches:
        at = 0
        for texts in slices(batch["text"]):
            langs = batch["lang"].slice(at, len(texts)).dictionary_encode()
            at += len(texts)
            owner = langs.indices.to_numpy()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                pieces = texts.filter(pa.array(owner == number)).to_pylist()
                data = b"".join(bytes([PAD]) * ORDER + t.encode() for t in pieces)
                data = np.frombuffer(data, np.uint8).astype(np.int64)
                grams = sum(data[k:len(data) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"]
                )


def _freeze(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Tabulate the code length of every byte after every context that is kept."""
    symbols = np.unique(np.concatenate([gram & 255, [PAD]]))
    classes = np.zeros(256, np.uint8)
    size = min(256, len(symbols) + 1)
    classes[symbols] = np.arange(size - len(symbols), size)
    digits = [classes[gram >> 8 * k & 255].astype(np.int64) for k in range(ORDER + 1)]
    room = max(1, TABLE_BYTES // (size * len(languages) * 4))
    cost = np.full((1, size, len(languages)), 8.0, np.float32)
    ids = np.zeros(1, np.int64)  # node of each context of the order below
    for order in range(ORDER + 1):
        context = sum((digits[k + 1] * size**k for k in range(order)), np.zeros(len(gram), np.int64))
        below = ids[np.arange(size**order) % len(ids)]
        seen, weight = np.unique(context, return_inverse=True)
        often = np.bincount(weight, n)
        kept = np.sort(seen[np.argsort(-often, kind="stable")[:max(0, room - len(cost))]]) if order else seen
        rows = cost[below[kept]].copy()
        inside = np.isin(context, kept)
        place = np.searchsorted(kept, context[inside])
        flat = (place * size + digits[0][inside]) * len(languages) + lang[inside]
        counts = np.bincount(flat, n[inside], rows.size).reshape(rows.shape)
        total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + distinct) / distinct), 0)
            rows = np.where(counts > 0, np.log2((total + distinct) / counts), rows + escape)
        ids = below.copy()
        ids[kept] = np.arange(len(kept)) + len(cost)
        cost = np.concatenate([cost, rows.astype(np.float32)])
    return LanguageModel(languages, classes, ids.astype(np.int32), cost)


def train_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", texts_per_language: int = 3000) -> LanguageModel:
    """Learn byte contexts from labelled texts.

    About ``texts_per_language`` rows of each language are drawn at random from
    all rows, read whole, and counted by the tasks; all of a rarer language's
    rows are used. Rows with a NULL text or language teach nothing. Without
    labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    drawn = rows.sampleBy("lang", {lang: min(1.0, texts_per_language / size) for lang, size in sizes.items()}, seed=7)
    counted = drawn.mapInArrow(_count_runs, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    names = found["lang"].combine_chunks().dictionary_encode() if len(found) else pa.array([], pa.string()).dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()], np.int64)
    lang = place[names.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
    return _freeze(languages, lang, found["gram"].to_numpy(), found["n"].to_numpy()) if languages else LanguageModel([], *[np.zeros(0)] * 3)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """Struct of ``lang``, ``score`` and ``bits_per_byte`` for a text column of ``docs``.

    ``score`` (0 to 1) is the winner's share of the languages' likelihoods for
    the whole text; equal code lengths go to the alphabetically first language.
    ``bits_per_byte`` is the winner's code length; ordinary text needs far less
    than the 8 bits of raw bytes. A text that is NULL or has no letter gets
    ``und`` with score 0 and NULL bits, and so does every text if the model
    knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def run(texts: pa.Array) -> pa.Array:
        known = shared.value
        lang, score, rate = [], [], []
        for part in slices(texts):
            data, bounds = buffer_of(part)
            bits = known.code_lengths(data, bounds)
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            lang += [known.languages[k] for k in best.tolist()]
            score.append(1 / np.exp2(least[:, None] - bits).sum(axis=1))
            rate.append(least / np.maximum(1, np.diff(bounds)))
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.concatenate(score or [[]])), pa.array(np.concatenate(rate or [[]]))],
            names=["lang", "score", "bits_per_byte"],
        )

    text = F.col(text_column)
    nothing = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")
    )
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), run(text)).otherwise(nothing)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` written in a language the model knows, with their own columns.

    Rejected are texts without letters and texts that no known language codes
    in fewer bits than their raw bytes take.
    """
    found = "".join(docs.columns) + "_language"
    marked = docs.withColumn(found, identify_language(docs, model, text_column))
    return marked.where(F.col(found)["bits_per_byte"] < 8).drop(found)
