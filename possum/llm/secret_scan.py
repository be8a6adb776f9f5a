"""Find credentials in whole texts and mask them.

Known forms come first: values assigned to a telling name, cloud access key
ids and long runs of hex digits. Other candidates are runs of characters that
keys are written in. A window slides over each run and keeps the count of
every character in it; adding one and dropping one updates the Shannon entropy
without counting again. A run with a window over the bound of its character
class is a secret, unless the allow list knows it. Known forms are cut out of a
run first, and a run that is no secret as a whole is tried again in parts, so
neither an id nor a harmless word hides the key beside it.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind: string, start: int, end: int>>"

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Where a run that is no secret as a whole is cut, one set after the other: names from values, folders, words.
SEPARATORS = ("=", "/", "+_-")
# Least entropy, in bits a character, of a window of 20 characters, by the characters of its run.
BOUNDS = {"hex": 3.0, "letters and digits": 3.6, "all": 3.9}
# Public identifiers and placeholders that look random.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i:.*(example|placeholder|changeme|your[_-]|xxxx|0123456789|abcdefghij).*)",
    r"[A-Za-z]+([/_=-]+[A-Za-z]+)*[/_=-]*[0-9]{0,4}",
    r"[0-9/_=+-]+",
)


def peak_entropy(run: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits a character, of any ``window`` characters in a row."""
    width = min(window, len(run))
    if not width:
        return 0.0
    part = [0.0, *(n * log2(n) for n in range(1, width + 1))]
    counts: dict[str, int] = {}
    total = 0.0
    least = float("inf")
    for at, char in enumerate(run):
        n = counts.get(char, 0)
        total += part[n + 1] - part[n]
        counts[char] = n + 1
        if at >= width:
            gone = run[at - width]
            n = counts[gone]
            total += part[n - 1] - part[n]
            counts[gone] = n - 1
        if at >= width - 1:
            least = min(least, total)
    return log2(width) - least / width


def _character_class(run: str) -> str:
    if not run.strip("0123456789abcdefABCDEF"):
        return "hex"
    return "letters and digits" if run.isalnum() else "all"


def _random_parts(text: str, start: int, end: int, allowed: re.Pattern, separators: tuple[str, ...] = SEPARATORS) -> list[tuple[int, int]]:
    """(start, end) of the run between two places if it looks random, else of its parts that do."""
    if end - start < WINDOW:
        return []
    run = text[start:end]
    if not allowed.fullmatch(run):
        peak = peak_entropy(run)
        if peak >= BOUNDS[_character_class(run)]:
            return [(start, end)]
        if peak < min(BOUNDS.values()):
            return []
    for level, cuts in enumerate(separators, 1):
        if any(c in run for c in cuts):
            parts = re.finditer(f"[^{cuts}]+", run)
            return [found for p in parts for found in _random_parts(text, start + p.start(), start + p.end(), allowed, separators[level:])]
    return []


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in ``text``, in order; ends are exclusive."""
    folded = text.lower()
    found = []
    if any(name in folded for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []  # stretches that known forms cover, in order and apart
    for start, end in sorted((start, end) for start, _, end in found):
        if known and start < known[-1][1]:
            start, end = known[-1][0], max(end, known.pop()[1])
        known.append((start, end))
    passed = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(known) and known[passed][1] <= start:
            passed += 1
        inside = passed
        while inside < len(known) and known[inside][0] < end:
            inside += 1
        at = start
        for a, b in [*known[passed:inside], (end, end)]:
            if at > start and text[at:at + 1] in ("/", "="):
                at += 1
            found += [(first, 3, last) for first, last in _random_parts(text, at, a, allowed)]
            at = max(at, b)
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def secret_spans(text: Column, allow: tuple[str, ...] = ALLOWED) -> Column:
    """Array of (kind, start, end) for the secrets of a text, by start and then kind.

    Positions count characters (code points); ends are exclusive. ``allow``
    holds patterns of whole runs, or parts of runs between separators, that are
    never reported for their entropy; known forms are always reported. Spans of
    different known forms may overlap; entropy adds only what lies outside
    them. NULL, empty and clean texts give an empty array.
    """
    pattern = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern)
        spans = [
            [{"kind": kind, "start": start, "end": end} for start, kind, end in find_spans(t.as_py() or "", allowed)]
            for t in texts
        ]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return run(text)


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[SECRET]", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mask``; overlapping secrets give one mask.

    Every row and column stays; a NULL text stays NULL.
    """
    pattern = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        allowed, out = re.compile(pattern), []
        for value in texts:
            text = value.as_py()
            pieces, done = [], 0
            for start, _, end in find_spans(text or "", allowed):
                if start >= done:
                    pieces += [text[done:start], mask]
                done = max(done, end)
            out.append("".join(pieces) + text[done:] if pieces else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_column, run(F.col(text_column)))
