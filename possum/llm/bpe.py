"""Byte-level BPE of whole texts, with long texts encoded in parallel pieces.

A text longer than ``PIECE`` characters is cut into pieces that different
tasks encode. The ids of neighbouring pieces are then joined pairwise, as in a
tree: the text around each join is encoded again in a growing window, until
its first and last ids are those that both sides already have there. Merges
depend only on nearby text, so the joined ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.words import row_key, slices

PIECE = 1 << 16
# Split pattern of tokenizer files whose byte-level pre-tokenizer names none.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AGREE = 4  # ids that a window must share with each side


def _byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE tokenizer file; truncation and padding in it are not used."""

    def __init__(self, path: str) -> None:
        self.path = path

    def __reduce__(self):
        return open_tokenizer, (self.path,)

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of every id."""
        with open(self.path, encoding="utf-8") as file:
            stored = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        found = {i: bytes(letters[c] for c in token) for token, i in stored["model"]["vocab"].items() if token not in self.special}
        found |= {i: text.encode() for text, i in self.special.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    @cached_property
    def core(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in enumerate(self.tokens) if token and i not in self.special.values()}
        return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the strings of special tokens in it become their ids."""
        return self.core.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _starts_character(self, token: int) -> bool:
        return not 0x80 <= self.tokens[token][0] < 0xC0

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the text that two encoded pieces make together."""
        reach = 2 * AGREE
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            while a and not self._starts_character(left[a]):
                a -= 1
            while b < len(right) and not self._starts_character(right[b]):
                b += 1
            window = self.encode(self.decode(np.concatenate([left[a:], right[:b]])))
            before = not a or len(window) > AGREE and (window[:AGREE] == left[a:a + AGREE]).all()
            after = b == len(right) or len(window) > AGREE and (window[-AGREE:] == right[b - AGREE:b]).all()
            if before and after:
                return np.concatenate([left[:a], window, right[b:]])
            reach *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        while len(pieces) > 1:
            pieces = [self.join(*pieces[k:k + 2]) if k + 1 < len(pieces) else pieces[k] for k in range(0, len(pieces), 2)]
        return pieces[0]


@lru_cache(maxsize=4)
def open_tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoder(tokenizer: ByteBpe):
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([tokenizer.encode(t).tobytes() for part in slices(texts) for t in part.to_pylist()], pa.binary())

    return encode


def _joiner(tokenizer: ByteBpe):
    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(x, "<u4") for x in pieces.sort_values("number")["ids"]]
        return pd.DataFrame({"row": pieces["row"].iloc[:1], "ids": [tokenizer.join_all(ids).tobytes()]})

    return join


def encode_texts(docs: DataFrame, tokenizer: ByteBpe, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of every whole text: ``id_column`` and ``ids`` (binary, 32-bit little-endian unsigned integers).

    No special tokens are added; those written out in a text are encoded as
    such. NULL and empty texts have no ids. Every row gives one row, also where
    id and text repeat; an empty table gives an empty result.
    """
    encode = _encoder(tokenizer)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    short = rows.where(F.length("text") <= PIECE).select("id", encode("text").alias("ids"))
    long = rows.where(F.length("text") > PIECE).withColumn("row", row_key("id", "text"))
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE))
    pieces = (
        long.dropDuplicates(["row"]).select("row", F.posexplode(F.transform(starts, lambda k: F.substring("text", (k * PIECE + 1).cast("int"), F.lit(PIECE)))).alias("number", "piece"))
        .repartition("row", "number").select("row", "number", encode("piece").alias("ids"))
    )
    joined = pieces.groupBy("row").applyInPandas(_joiner(tokenizer), "row binary, ids binary")
    return short.unionByName(long.select("id", "row").join(joined, "row").select("id", "ids")).withColumnRenamed("id", id_column)


def decode_ids(tokenizer: ByteBpe, ids: str = "ids"):
    """Text column of an ``ids`` column; bytes that are not UTF-8 become U+FFFD, NULL stays NULL."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else tokenizer.decode(np.frombuffer(v, "<u4")) for v in values.to_pylist()], pa.string())

    return decode(F.col(ids))
