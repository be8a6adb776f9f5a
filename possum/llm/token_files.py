"""Token ids of a corpus in compact files, coded by an asymmetric numeral system.

A file row holds one segment of consecutive documents: their ids, how many
tokens each has, and the coded tokens. A segment has one static frequency
table, counted over all of its tokens and shared by its blocks. A block is
coded on its own by interleaved rANS lanes that numpy steps through together;
it starts with the lanes' states and the checksum of its tokens, and holds
checkpoints (states and place in the code), so any block, and any stretch
between two checkpoints, can be decoded alone.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from possum.llm.words import slices

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 20
LANES = 1 << 11
CHECKPOINT_STEPS = 128
NARROW_IDS = 1 << 20  # ids below this are counted in a table, others by sorting
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEAD = struct.Struct("<4sBII")  # magic, precision, distinct tokens, blocks
BLOCK = struct.Struct("<IIII")  # tokens, checksum, code words, checkpoints
MAGIC = b"RANS"

# The split pattern of tokenizer files that drop white space and mark word ends.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Words between white space, as tokenizer files define it: \x1c-\x1f belong to words.
UNSPACED = re.compile(r"[\S\x1c-\x1f]+")
# Text of these characters can be lower-cased and split here; others can change under normalization.
PLAIN = re.compile(r"[\t-\r -~\xc0-\xd6\xd8-\xf6\xf8-\xff]*")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^\sa-z0-9\xdf-\xf6\xf8-\xff]+")
PARTS_AT_ONCE = 1000
KNOWN_PARTS = 500_000


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words.

    Files with another split pattern than ``SPLIT`` are used on whole texts.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        layout = self.tokenizer.to_str()
        self.by_word = all(json.dumps(part) in layout for part in (SPLIT, WORD_END, "Lowercase"))
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, "<u4") for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, text: str) -> bool:
        return PLAIN.fullmatch(text) is not None and not any(token in text for token in self.special)

    def _split(self, text: str) -> list[str]:
        """Parts of a text whose ids do not depend on each other: plain ones, and whole words that are not plain."""
        if self._plain(text):
            return PARTS.findall(text.lower())
        return [p for word in UNSPACED.findall(text) for p in (PARTS.findall(word.lower()) if self._plain(word) else [word])]

    def _encode_plain(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of each part; many parts are encoded as one text and told apart by their word ends."""
        groups = [parts[at:at + PARTS_AT_ONCE] for at in range(0, len(parts), PARTS_AT_ONCE)]
        for group, ids in zip(groups, self._library([" ".join(g) for g in groups])):
            stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(stops) != len(group):
                raise ValueError("the tokenizer split a part of a word")
            data, start = ids.tobytes(), 0
            for stop in stops.tolist():
                yield data[start:stop]
                start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit little-endian unsigned integers, without special tokens around them."""
        if not self.by_word:
            return [ids.tobytes() for ids in self._library(texts)]
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        split = [self._split(text) for text in texts]
        fresh = set().union(*split).difference(self.known)
        other = [part for part in fresh if not self._plain(part)]
        plain = list(fresh.difference(other))
        self.known.update(zip(plain, self._encode_plain(plain)))
        self.known.update(zip(other, (ids.tobytes() for ids in self._library(other))))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _symbols(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in ascending order, the place of each id among them, and their counts."""
    if ids.max() >= NARROW_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    tokens = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.uint32)
    place[tokens] = np.arange(len(tokens))
    return tokens.astype(np.uint32), place[ids], counts[tokens]


def scale_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Frequencies that sum to 2**bits, none of them zero, close to the counts' shares."""
    share = counts / counts.sum() * (1 << bits)
    scaled = np.maximum(1, np.floor(share)).astype(np.int64)
    spare = (1 << bits) - int(scaled.sum())
    if spare >= 0:
        scaled[np.argsort(scaled - share, kind="stable")[:spare]] += 1
    while spare < 0:
        # Rare tokens were raised to 1; frequent ones give that back in proportion.
        over = scaled - 1
        take = np.minimum(over, -(-over * -spare // over.sum()))
        take[np.cumsum(take) > -spare] = 0
        if not take.any():
            take[np.argmax(over)] = 1
        scaled -= take
        spare += int(take.sum())
    return scaled


def _encode_block(symbols: np.ndarray, freq: np.ndarray, start: np.ndarray, bits: int) -> tuple[list[np.ndarray], np.ndarray, list[tuple[int, np.ndarray]]]:
    """Code words in reading order, the lanes' final states, and checkpoints (words left, states)."""
    states = np.full(LANES, LOW, np.uint64)
    steps = -(-len(symbols) // LANES)
    words, written, marks = [], 0, []
    room = np.uint64(1) << np.uint64(63 - bits)
    for step in range(steps - 1, -1, -1):
        part = symbols[step * LANES:(step + 1) * LANES]
        x, f = states[:len(part)], freq[part]
        full = x >= f * room
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        written += len(words[-1])
        x = np.where(full, x >> WORD, x)
        whole = x // f
        states[:len(part)] = (whole << np.uint64(bits)) + (x - whole * f) + start[part]
        if step and step % CHECKPOINT_STEPS == 0:
            marks.append((written, states.copy()))
    return words[::-1], states, marks[::-1]


def encode_segment(ids: np.ndarray) -> bytes:
    """One coded segment: frequency table, then blocks."""
    if not len(ids):
        return HEAD.pack(MAGIC, 0, 0, 0)
    tokens, symbols, counts = _symbols(ids)
    bits = max(12, min(24, len(tokens).bit_length() + 4))
    if len(tokens) > 1 << bits:
        raise ValueError("more than 2**24 distinct tokens in one segment")
    scaled = scale_counts(counts, bits)
    freq, start = scaled.astype(np.uint64), (np.cumsum(scaled) - scaled).astype(np.uint64)
    table = zlib.compress(np.diff(tokens, prepend=np.uint32(0)).astype("<u4").tobytes() + scaled.astype("<u4").tobytes())
    out = [HEAD.pack(MAGIC, bits, len(tokens), -(-len(ids) // BLOCK_TOKENS)), struct.pack("<I", len(table)), table]
    for at in range(0, len(ids), BLOCK_TOKENS):
        words, states, marks = _encode_block(symbols[at:at + BLOCK_TOKENS], freq, start, bits)
        total = sum(map(len, words))
        out.append(BLOCK.pack(len(ids[at:at + BLOCK_TOKENS]), zlib.crc32(ids[at:at + BLOCK_TOKENS].astype("<u4").tobytes()), total, len(marks)))
        out.append(states.astype("<u8").tobytes())
        out += [struct.pack("<I", total - left) + held.astype("<u8").tobytes() for left, held in marks]
        out += [w.tobytes() for w in words]
    return b"".join(out)


class Segment:
    """A coded segment, decoded whole or by stretches between checkpoints."""

    def __init__(self, data: bytes) -> None:
        magic, bits, distinct, blocks = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self.blocks: list[tuple] = []
        if not blocks:
            return
        (size,) = struct.unpack_from("<I", data, HEAD.size)
        at = HEAD.size + 4
        table = np.frombuffer(zlib.decompress(data[at:at + size]), "<u4")
        self.bits = np.uint64(bits)
        self.tokens = np.cumsum(table[:distinct], dtype=np.uint32)
        freq = table[distinct:].astype(np.int64)
        self.freq, self.start = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
        self.slots = np.repeat(np.arange(distinct, dtype=np.uint32), freq)
        at += size
        for _ in range(blocks):
            count, check, words, marks = BLOCK.unpack_from(data, at)
            at += BLOCK.size
            places = [(0, 0, np.frombuffer(data, "<u8", LANES, at))]
            at += 8 * LANES
            for k in range(marks):
                (place,) = struct.unpack_from("<I", data, at)
                places.append(((k + 1) * CHECKPOINT_STEPS, place, np.frombuffer(data, "<u8", LANES, at + 4)))
                at += 4 + 8 * LANES
            self.blocks.append((count, check, np.frombuffer(data, "<u4", words, at), places))
            at += 4 * words

    def stretch(self, block: int, number: int) -> np.ndarray:
        """Tokens of a block from checkpoint ``number`` to the next one."""
        count, _, words, places = self.blocks[block]
        step, place, states = places[number]
        end = places[number + 1][0] if number + 1 < len(places) else -(-count // LANES)
        states, out = states.astype(np.uint64), []
        mask = (np.uint64(1) << self.bits) - np.uint64(1)
        for at in range(step, end):
            x = states[:min(LANES, count - at * LANES)]
            slot = x & mask
            symbol = self.slots[slot]
            out.append(symbol)
            x = self.freq[symbol] * (x >> self.bits) + slot - self.start[symbol]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | words[place:place + len(low)]
            place += len(low)
            states[:len(x)] = x
        return self.tokens[np.concatenate(out)]

    def decode(self) -> np.ndarray:
        """All tokens; raises ValueError if a block does not match its checksum."""
        found = [np.zeros(0, np.uint32)]
        for number, (_, check, _, places) in enumerate(self.blocks):
            ids = np.concatenate([self.stretch(number, k) for k in range(len(places))])
            if zlib.crc32(ids.astype("<u4").tobytes()) != check:
                raise ValueError("token block does not match its checksum")
            found.append(ids)
        return np.concatenate(found)


SEGMENTS = "part int, number int, doc_ids array<long>, lengths array<long>, tokens long, payload binary"


def _segments(path: str, end_id: int):
    """Encode texts in their order and close a segment whenever it is full."""

    def close(part: int, number: int, docs: list, coded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(coded), "<u4")
        columns = {
            "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
            "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "lengths": pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())),
            "tokens": pa.array([len(ids)], pa.int64()), "payload": pa.array([encode_segment(ids)], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
        part, number, docs, coded, size = 0, 0, [], [], 0
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], 1 << 20):
                part = batch["part"][0].as_py()
                docs += batch["id"].slice(at, len(texts)).to_pylist()
                at += len(texts)
                fresh = [ids + end for ids in encoder.encode(texts.to_pylist())]
                coded += fresh
                size += sum(map(len, fresh)) // 4
                if size >= SEGMENT_TOKENS:
                    yield close(part, number, docs, coded)
                    number, docs, coded, size = number + 1, [], [], 0
        if docs:
            yield close(part, number, docs, coded)

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids to ``folder`` in ascending id order.

    ``tokenizer`` is the path of a tokenizer file; no special tokens are added,
    and ``end_id`` follows each document. NULL and empty texts hold only that
    id; NULL ids come first; rows that repeat an id are all written.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    placed = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    placed.mapInArrow(_segments(tokenizer, end_id), SEGMENTS).write.parquet(folder)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lengths = batch["lengths"][row].values.to_numpy()
            ids = Segment(batch["payload"][row].as_py()).decode().astype("<u4")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            data = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
            before = batch["before"][row].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][row].values, pa.array(starts + before), pa.array(data, pa.binary())], names=["doc_id", "start", "ids"]
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` is binary, 32-bit little-endian unsigned integers. Blocks that do
    not match their checksum raise an error.
    """
    segments = spark.read.parquet(folder)
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    sums, before = [], 0
    for row in totals:
        sums.append((row.part, before))
        before += row.tokens
    parts = spark.createDataFrame(sums, "part int, earlier long")
    earlier = Window.partitionBy("part").orderBy("number")
    inside = segments.select("part", "number", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("inner"))
    placed = segments.join(parts, "part").join(inside, ["part", "number"])
    start = (F.col("earlier") + F.col("inner")).alias("before")
    return placed.select("doc_ids", "lengths", "payload", start).mapInArrow(_unpack, "doc_id long, start long, ids binary")
