"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints that differ in at most ``radius`` bits are linked, and linked
documents form one component. Fingerprints are split into blocks of bits; two
linked ones agree on some choice of blocks, so each choice deals them into
buckets, and only fingerprints of one bucket are compared. The number of bits
in a bucket's key follows the number of fingerprints, which keeps buckets at a
steady size; buckets that are larger all the same are cut into slots, and every
two slots meet in a task of their own.

Inside a bucket, fingerprints are stored as vertical bit planes, 64 to a
machine word. Carry-save adders count differing bits for 64 of them at a time,
and words in which every count has passed the radius are left out of the
remaining planes.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.components import connected_components, settle
from possum.llm.words import row_key, slices

BUCKET_ROWS = 2048
SLOT_ROWS = 4096
PLANES_AT_ONCE = 8


def _fingerprint(text: bytes, shingle: int, code) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return code(joined)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle]])
    hashes = np.fromiter(
        (code(joined[a:b]) for a, b in zip(starts.tolist(), (ends[shingle - 1:] - 1).tolist())), np.uint64, len(starts)
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(ones, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """64-bit SimHash of a text's word shingles, as a long with the same bits.

    A-Z count as a-z; words are runs without ASCII white space. A bit is set if
    it is set in over half of the shingles' XXH64 hashes, repeats included. A
    text of fewer words is one shingle; a NULL, empty or blank text gives 0.
    """

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        code = partial(xxhash.xxh64_intdigest, seed=seed)
        found = [
            _fingerprint(text.encode(), shingle, code) for part in slices(texts) for text in part.to_pylist()
        ]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return run(text)


def _add(total: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: sum and carry of three one-bit numbers, 64 lanes to a word."""
    half = a ^ b
    return total ^ half, (a & b) | (total & half)


class _Counters:
    """Vertical counters of differing bits; ``over`` marks lanes past what they hold."""

    def __init__(self, shape: tuple[int, ...]) -> None:
        self.digits = [np.zeros(shape, np.uint64) for _ in range(3)]
        self.over = np.zeros(shape, np.uint64)

    def add(self, planes: list[np.ndarray]) -> None:
        for k in range(3):
            carries = []
            for a, b in zip(planes[::2], planes[1::2]):
                self.digits[k], carry = _add(self.digits[k], a, b)
                carries.append(carry)
            planes = carries
        for plane in planes:
            self.over |= plane

    def beyond(self, radius: int) -> np.ndarray:
        """Lanes whose count is larger than ``radius`` (at most 7)."""
        larger, equal = np.zeros_like(self.over), ~np.zeros_like(self.over)
        for k in (2, 1, 0):
            if radius >> k & 1:
                equal &= self.digits[k]
            else:
                larger |= equal & self.digits[k]
                equal &= ~self.digits[k]
        return larger | self.over

    def keep(self, alive: np.ndarray) -> None:
        self.digits = [d[alive] for d in self.digits]
        self.over = self.over[alive]


def near_matrix(values: np.ndarray, radius: int) -> np.ndarray:
    """Row i has bit j set if values i and j differ in at most ``radius`` bits."""
    n, width = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, width * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8").astype(np.uint64)
    own = np.where(bits.T.astype(bool), ~np.uint64(0), np.uint64(0))
    near = np.zeros((n, width), np.uint64)
    for at in range(0, n, 512):
        rows = own[:, at:at + 512]
        height = rows.shape[1]
        counts, row, word = _Counters((height * width,)), np.repeat(np.arange(height), width), np.tile(np.arange(width), height)
        for plane in range(0, 64, PLANES_AT_ONCE):
            counts.add([planes[p][word] ^ rows[p][row] for p in range(plane, plane + PLANES_AT_ONCE)])
            alive = counts.beyond(radius) != ~np.uint64(0)
            if not alive.all():
                counts.keep(alive)
                row, word = row[alive], word[alive]
        near[at + row, word] = ~counts.beyond(radius)
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    return near


def _members(row: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little"))


def _link(radius: int):
    """One link from each fingerprint of a bucket to the smallest it reaches there."""

    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(bucket["fingerprint"].to_numpy())
        near = near_matrix(values.view(np.uint64), radius)
        left = np.bitwise_or.reduce(near, axis=0) if len(near) else near
        linked = np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1)
        a, b = [], []
        for first in linked.tolist():
            if not int(left[first // 64]) >> (first % 64) & 1:
                continue
            fresh = np.array([first])
            left[first // 64] &= ~np.uint64(1 << first % 64)
            while len(fresh):
                reached = np.bitwise_or.reduce(near[fresh], axis=0) & left
                left &= ~reached
                fresh = _members(reached)
                a.append(values[fresh])
                b.append(np.full(len(fresh), values[first]))
        return pd.DataFrame({"a": np.concatenate(a or [values[:0]]), "b": np.concatenate(b or [values[:0]])})

    return run


def _bucket_keys(count: int, radius: int) -> list[Column]:
    """Keys such that two fingerprints within ``radius`` bits share at least one of them."""
    need = max(0, ceil(log2(max(1, count) / BUCKET_ROWS)))
    blocks = next((m for m in range(radius + 1, radius + 4) if (m - radius) * (64 // m) >= need), radius + 4)
    agree, width = blocks - radius, 64 // blocks
    used = min(width, ceil(need / agree))
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), agree)):
        key = F.lit(number).cast("long")
        for block in chosen:
            part = F.shiftrightunsigned(F.col("fingerprint"), block * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
            key = F.shiftleft(key, used).bitwiseOR(part)
        keys.append(key)
    return keys if used else keys[:1]


def linked_fingerprints(values: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    keys = _bucket_keys(values.count(), radius)
    dealt = values.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    sizes = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / SLOT_ROWS).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("fingerprint"), F.col("slots")).cast("int")
    others = F.when(F.col("slots") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("slots") - 1), lambda k: k != F.col("slot"))
    )
    meeting = (
        dealt.join(sizes, "bucket").withColumn("slot", slot).withColumn("other", F.explode(others))
        .select("fingerprint", "bucket", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"))
    )
    return meeting.groupBy("bucket", "low", "high").applyInPandas(_link(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per row of ``docs``: ``id_column``, ``row_key`` (a digest of
    id and text), ``fingerprint`` (long), ``group`` (smallest fingerprint of the
    component) and ``component_id``, the smallest id reachable over links of at most ``radius`` (up to 7) differing bits. Texts
    without words have fingerprint 0 and are linked like any other. NULL ids
    never name a component unless it has no other id. An empty table gives an
    empty result; other columns are ignored.
    """
    if not 0 <= radius <= 7:
        raise ValueError("radius must lie between 0 and 7 bits")
    prints = settle(
        docs.select(
            F.col(id_column).alias("id"),
            row_key(id_column, text_column).alias("row_key"),
            fingerprint(F.col(text_column), shingle).alias("fingerprint"),
        )
    )
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    members = placed.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_column), "row_key", "fingerprint", F.col("root").alias("group"), "component_id"
    )


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    All columns are returned as they are. A group without any id keeps the row
    with the smallest digest of its text; rows that repeat an id and text
    count as one.
    """
    found = near_duplicates(docs, id_column, text_column, shingle, radius)
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.col("row_key").alias("row_key"))
    kept = found.groupBy("group").agg(F.min(order).alias("best")).select(F.col("best.row_key").alias("kept"))
    return _first_rows(docs, kept, row_key(id_column, text_column))


def _first_rows(docs: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """One row of ``docs`` for each key in ``kept``."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("key"))
    chosen = whole.join(kept, whole["key"] == kept["kept"], "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return chosen.withColumn("place", place).where("place = 1").select("doc.*")
