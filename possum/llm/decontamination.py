"""Find passages of benchmark items in training documents.

Documents are read in windows as long as each benchmark item. A window's
SimHash is looked up in a multi-index: fingerprints are cut into eight bytes,
and one within the radius differs from the item's in few bits of some byte, so
tables of near bytes return every item within the radius. Those candidates are
verified by their exact weighted similarity: shared shingles over all shingles,
each weighted by how often it occurs.

A window that is similar enough must hold a known share of shingles that occur
in the benchmark. Only such windows are fingerprinted, which leaves most
documents after one look-up per word.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.words import PUNCTUATION, WORD_BASE, RunHash, slices, words_of

MATCHES = "array<struct<item_id: string, similarity: double, first_word: int, n_words: int>>"
# Benchmark text held by a task at a time; larger benchmarks are matched part by part.
PART_BYTES = 16 << 20
# Windows are fingerprinted over stretches of this many words, and compared with so many items at a time.
STRETCH = 1 << 15
COMPARED_AT_ONCE = 1 << 22


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pack(ones: np.ndarray) -> np.ndarray:
    return np.packbits(ones, axis=1, bitorder="little")


class ItemIndex:
    """Benchmark items by fingerprint, and all their shingles."""

    def __init__(self, ids: list[str], texts: list[str], shingle: int, similarity: float, radius: int) -> None:
        self.shingle, self.similarity = shingle, similarity
        self.ids, self.counts, sizes, prints = [], [], [], []
        for name, text in zip(ids, texts):
            hashes = self.shingles(words_of(pa.array([text]), PUNCTUATION, True).hashes)
            if len(hashes):
                self.ids.append(name)
                self.counts.append(Counter(hashes.tolist()))
                sizes.append(len(hashes))
                prints.append(_pack((_bits(hashes).sum(axis=0, dtype=np.int64) * 2 > len(hashes))[None, :])[0])
        self.sizes = np.array(sizes, np.int64)
        self.known = np.array(sorted({h for c in self.counts for h in c}), np.uint64)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known >> np.uint64(44)] = True
        self.radius, self.prints = radius, np.array(prints, np.uint8).reshape(-1, 8)
        # Items only meet windows of their own length, so each length has tables of its own.
        self.shelves = []
        for size in np.unique(self.sizes).tolist():
            own = np.flatnonzero(self.sizes == size)
            self.shelves.append((size, own, self._near_bytes(self.prints[own], radius // 8)))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        at = np.arange(max(0, len(words) - self.shingle + 1))
        return RunHash(words, WORD_BASE).runs(at, at + self.shingle)

    def least(self, size: int) -> int:
        """Shingles that two windows share at least: of equally large sets of similarity s, 2s / (1 + s) of their members."""
        return ceil(size * 2 * self.similarity / (1 + self.similarity) - 1e-9)

    @staticmethod
    def _near_bytes(prints: np.ndarray, flips: int) -> np.ndarray:
        """near[byte number, byte value]: bit set of the items whose byte differs in at most ``flips`` bits."""
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ prints[None]) <= flips
        return np.packbits(apart.transpose(2, 0, 1), axis=2)

    def is_known(self, hashes: np.ndarray) -> np.ndarray:
        found = self.filter[hashes >> np.uint64(44)]
        maybe = np.flatnonzero(found)
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        found[maybe] = self.known[place] == hashes[maybe]
        return found

    def matches(self, hashes: np.ndarray, known: np.ndarray) -> list[dict]:
        """The best window of each item that a text's shingles match."""
        best: dict[int, dict] = {}
        sums = np.concatenate([[0], np.cumsum(known)])
        for size, own, near in self.shelves:
            least = self.least(size)
            if len(hashes) < size or sums[-1] < least:
                continue
            start = np.flatnonzero(sums[size:] - sums[:-size] >= least)
            for part in np.split(start, np.flatnonzero(np.diff(start // STRETCH)) + 1) if len(start) else []:
                prints = self._window_prints(hashes, part, size)
                step = max(1, COMPARED_AT_ONCE // len(own))
                for at in range(0, len(part), step):
                    self._verify(hashes, size, part[at:at + step], prints[at:at + step], own, near, best)
        return [best[item] for item in sorted(best)]

    @staticmethod
    def _window_prints(hashes: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of neighbouring windows, from sums over the stretch that they cover."""
        low = start[0]
        ones = np.zeros((start[-1] + size - low + 1, 64), np.int32)
        np.cumsum(_bits(hashes[low:start[-1] + size]), axis=0, out=ones[1:])
        return _pack((ones[start - low + size] - ones[start - low]) * 2 > size)

    def _verify(self, hashes: np.ndarray, size: int, start: np.ndarray, prints: np.ndarray, own: np.ndarray, near: np.ndarray, best: dict) -> None:
        """Look windows up and keep the best similar one of each item; of equally good ones, the first."""
        found = np.bitwise_or.reduce(near[np.arange(8), prints], axis=1)
        window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(own)))
        item = own[item]
        whole = lambda bytes_: np.ascontiguousarray(bytes_).view(np.uint64).ravel()
        within = np.bitwise_count(whole(prints)[window] ^ whole(self.prints)[item]) <= self.radius
        for window, item in zip(window[within].tolist(), item[within].tolist()):
            at, want = int(start[window]), self.counts[item]
            # A similar window lacks few of the item's shingles, so its first ones can't all be foreign.
            if not any(map(want.__contains__, hashes[at:at + size - self.least(size) + 1].tolist())):
                continue
            have = Counter(hashes[at:at + size].tolist())
            shared = sum((have & want).values())
            score = shared / (2 * size - shared)
            if score >= self.similarity and score > best.get(item, {"similarity": 0})["similarity"]:
                best[item] = {"item_id": self.ids[item], "similarity": score, "first_word": at, "n_words": size + self.shingle - 1}


def _matcher(index):
    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        items, out = index.value, []
        for part in slices(texts):
            words = words_of(part, PUNCTUATION, True)
            hashes = items.shingles(words.hashes)
            known = items.is_known(hashes) if len(items.known) else np.zeros(len(hashes), bool)
            for a, b in zip(words.first[:-1].tolist(), (words.first[1:] - items.shingle + 1).tolist()):
                out.append(items.matches(hashes[a:b], known[a:b]) if b > a and known[a:b].any() else [])
        return pa.array(out, pa.list_(pa.struct(
            [("item_id", pa.string()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("n_words", pa.int32())]
        )))

    return match


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
    matches: str = "matches", similarity: float = 0.8, shingle: int = 5, radius: int = 23,
) -> DataFrame:
    """``docs`` with an array column of the benchmark items that each whole text contains.

    An item is contained if a window of its own length in words has a weighted
    similarity of at least ``similarity`` with it over runs of ``shingle``
    words, within ``radius`` bits of SimHash distance. Words are compared in
    lower case without ASCII punctuation. Each match names the item, its best
    window and that window's similarity. NULL and empty texts match nothing;
    items that are NULL or have fewer than ``shingle`` words are never matched;
    an empty benchmark leaves every array empty. A column named like
    ``matches`` is replaced; other columns are kept.

    The benchmark is sent to the tasks in parts of at most ``PART_BYTES``, or
    one item if that is longer.
    """
    spark = docs.sparkSession
    chosen = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil(total / PART_BYTES) or 1
    found = None
    for part in range(parts):
        rows = chosen.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([r.id for r in rows], [r.text for r in rows], shingle, similarity, radius)
        column = _matcher(spark.sparkContext.broadcast(index))(F.col(text_column))
        found = column if found is None else F.concat(found, column)
    return docs.withColumn(matches, found)


def without_benchmark_items(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with their own columns."""
    matches = "".join(docs.columns) + "_matches"
    return with_benchmark_matches(docs, items, text_column, matches=matches, **options).where(F.size(matches) == 0).drop(matches)
