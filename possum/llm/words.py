"""Words of whole text columns, hashed on Arrow buffers without a Python loop per word.

A word is a run of bytes that are not separators; the default separators are
the ASCII space characters, the same set that ``bytes.split()`` uses. Hashes
are polynomials over random byte codes modulo 2**64, so the hash of any run of
bytes or words is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())

BYTE_BASE = 0x2545F4914F6CDD1D
WORD_BASE = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


class Words(NamedTuple):
    """Words of several texts in one buffer; text i owns words first[i] to first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    room = 1 << max(12, int(size - 1).bit_length())
    return _powers(base, room)[:size]


class RunHash:
    """Hashes of any runs [start, end) of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        self.inverse = pow(base, -1, _WRAP)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * powers(self.inverse, len(self.sums))[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


@lru_cache(maxsize=8)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@lru_cache(maxsize=8)
def _word_bytes(separators: bytes) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[pa.Array]:
    """Runs of rows of at most ``limit`` bytes each, or of one longer text; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    at = 0
    while at < len(texts):
        upto = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:at + 100_000]), limit, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry than texts)."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """Hash of every word of ``texts`` (no NULLs); ``fold_case`` treats A-Z as a-z."""
    data, bounds = buffer_of(texts)
    if not len(data):
        return Words(np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64))
    inside = _word_bytes(separators)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = RunHash(_byte_codes(fold_case)[data], BYTE_BASE).runs(start, end)
    return Words(np.searchsorted(start, bounds), hashes)


def row_key(*columns: str) -> Column:
    """A 16-byte key of a row's values: equal rows, and only those, share it."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x1f", *parts)))
