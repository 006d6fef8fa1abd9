"""Token ids of a corpus in blocks with Elias-Fano document boundaries.

A block holds the concatenated ids of consecutive documents as little-endian
unsigned 32-bit integers, and where each document ends as an Elias-Fano
sequence: the low bits of every end packed side by side, the high bits in
unary, and the place of every 256th one bit so that an end is found without
reading those before it.  That takes about two bits and the low bits for each
document in place of a 64-bit offset.  Blocks are rows of a Parquet table, so
any store that Spark writes to can hold them and a lost task leaves nothing.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

END_ID = 0
#: A block is closed once it has this many ids.
BLOCK_IDS = 1_000_000
#: Encoded pieces that a Python worker remembers in each of two generations.
KNOWN_PIECES = 150_000
SELECT_STEP = 256

_BLOCK = "part int, block int, doc_ids array<long>, n_ids long, ids binary, low_bits int, low binary, high binary, selects binary"


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, selects: bytes):
        self.n, self.low_bits, self.low, self.high, self.selects = n, low_bits, low, high, selects

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()
        return cls(n, low_bits, pack(low.ravel()), pack(high), ones[::SELECT_STEP].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The i-th value, read from the nearest stored one bit on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(np.frombuffer(self.selects, "<u4")[i // SELECT_STEP])
        left, byte = i % SELECT_STEP, at // 8
        bits = self.high[byte] >> at % 8 << at % 8
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (one - i) << self.low_bits | window >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (ones - np.arange(self.n) << self.low_bits) + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


class Remembered(dict):
    """Values of a function by argument: the latest ``most``, and of those before them the ones still in use.

    Most words of a corpus occur once, so a value is kept from its second use on,
    which a byte for each hash tells.  A value that ``parts`` can join from others
    is not kept.
    """

    def __init__(self, function: Callable[[str], bytes], most: int, parts: Callable[[str], bytes | None] = lambda key: None):
        super().__init__()
        self.function, self.most, self.parts, self.older = function, most, parts, {}
        self.used = bytearray(1 << 21)

    def __missing__(self, key: str) -> bytes:
        if (joined := self.parts(key)) is not None:
            return joined
        value = self.older.get(key)
        if value is None:
            value, place = self.function(key), hash(key)
            place, mark = place % len(self.used), place >> 40 & 255
            if self.used[place] != mark:
                self.used[place] = mark
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the pieces of byte-level BPE.

    No token spans the start of a run of white space, or the last space of a
    run and what comes before it.  Texts are cut there, and every piece is
    encoded once and looked up afterwards.  A piece that is a word and its
    punctuation goes straight to the tokenizer's merges, any other through the
    whole tokenizer.  Texts with special tokens are encoded whole, and so are all
    texts where the file describes another kind of tokenizer.
    """

    cuts = re.compile(r" (?=\S)|(?<=\S)(?=\n)")
    double_space = re.compile(r"\s\s")
    #: Letters of Latin script between an optional line break and marks other than the apostrophe, which can belong to the word.
    plain = re.compile(r"(\n?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([!-&(-/:-@\[-`{-~]*)")
    #: Byte-level vocabularies write bytes without a printable Latin-1 character as those from U+0100 on.
    byte_names = dict(enumerate(range(256))) | {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.in_pieces = self._cuts_like_bytes(json.loads(self.tokenizer.to_str()))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Remembered(self._piece, known_pieces, self._with_marks)
        self.marks = Remembered(self._merged, 10_000)

    @staticmethod
    def _cuts_like_bytes(file: dict) -> bool:
        """Whether the tokenizer takes texts as they are and cuts them as ``cuts`` expects."""
        cut, model = file["pre_tokenizer"] or {}, file["model"]
        plain_model = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        return plain_model and not file["normalizer"] and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]

    def _library(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, word: str) -> bytes:
        return self._ids(word.encode().decode("latin-1").translate(self.byte_names))

    def _ids(self, named: str) -> bytes:
        """The ids of a word whose bytes are written as the vocabulary does."""
        ids = [t.id for t in self.model.tokenize(named)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _with_marks(self, piece: str) -> bytes | None:
        """The ids of a word and the marks after it, which are known apart."""
        if piece[-1:].isalnum():
            return None
        found = self.plain.fullmatch(piece)
        return self.known[found[1]] + self.marks[found[2]] if found and found[2] else None

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece, which had a space before it unless it starts with a line break."""
        if piece.isascii() and piece.isalpha():
            return self._ids(chr(self.byte_names[32]) + piece)
        if not self.plain.fullmatch(piece):
            return self._library(piece if piece.startswith("\n") else " " + piece)
        return self.marks["\n"] + self._merged(piece[1:]) if piece.startswith("\n") else self._merged(" " + piece)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.in_pieces or any(s in text for s in self.special):
            return self._library(text)
        first, *pieces = self.cuts.split(text) if self.double_space.search(text) else text.replace("\n", " \n").split(" ")
        return self._library(first) + b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def _blocks(tokenizer: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([END_ID], dtype="<u4").tobytes()
        block, doc_ids, ids, ends, length = 0, [], [], [], 0

        def closed() -> pd.DataFrame:
            ef = EliasFano.encode(np.array(ends))
            return pd.DataFrame([(part, block, doc_ids, length, b"".join(ids), ef.low_bits, ef.low, ef.high, ef.selects)], columns=[c.split()[0] for c in _BLOCK.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                encoded = encoder.encode(text or "") + end
                length += len(encoded) // 4
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(encoded)
                ends.append(length)
                if length >= BLOCK_IDS:
                    yield closed()
                    block, doc_ids, ids, ends, length = block + 1, [], [], [], 0
        if doc_ids:
            yield closed()

    return run


def write_token_ids(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text and write the blocks to ``path`` in ascending ``doc_id`` order.

    Each document ends with id 0.  A null text counts as empty, null ids come
    first, repeated ids stay side by side, and an empty table writes no block.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(_blocks(tokenizer), _BLOCK).write.parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            ends = EliasFano(len(b.doc_ids), b.low_bits, b.low, b.high, b.selects).values()
            starts = np.concatenate([[0], ends[:-1]])
            crc = [zlib.crc32(b.ids[4 * s : 4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
            doc_ids = pd.array([None if x is None or x != x else int(x) for x in b.doc_ids], dtype="Int64")
            yield pd.DataFrame({"part": b.part, "block": b.block, "doc_id": doc_ids, "first": starts, "n_tokens": ends - starts, "ids_crc32": crc})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """For every document in the blocks of ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, those of earlier
    blocks included.
    """
    blocks = spark.read.parquet(path)
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier("part")), F.lit(0)).alias("block_start")).join(parts, "part")
    found = blocks.mapInPandas(_documents, "part int, block int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
