"""Byte-level BPE encoding and decoding through sentencepiece.

A rank file lists byte strings in the order in which their merges were learned. The same
vocabulary becomes a sentencepiece BPE model without any training: every byte is written as one
printable character, a piece's score is its negative rank, so the earliest merge wins, and
normalisation is switched off. A text is cut by the split pattern, each part is encoded by that
model, and decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.tables import documents, tokenizer_file
from fieldledger.llm.text_columns import int_lists
from fieldledger.llm.worker_memory import LONGEST_REMEMBERED, release_buffers, remembered

# Parts of a text that are encoded separately: contractions, words, numbers and other signs, each
# with the space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a sign always begins a new part, so texts may be cut there first and the ids of
# each stretch remembered.
stretches = re.compile(r"(?= \S)").split

_REMEMBERED = 1 << 19
# Byte b is written as the character of this code point: past the signs that vocabularies treat
# specially, and all of them letters.
_FIRST_CHARACTER = 0x4E00
_PIECE_NORMAL, _PIECE_UNKNOWN, _MODEL_BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file, by rank. Ranks run from 0 without gaps."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranked[i] for i in range(len(ranked))]


def as_characters(data: bytes) -> str:
    """One character per byte."""
    return "".join([chr(_FIRST_CHARACTER + b) for b in data])


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field of a protocol buffer message: text or message, whole number, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialize_model(ranked: list[bytes]) -> bytes:
    """A sentencepiece BPE model in which the id of each byte string is its rank."""
    pieces = [(as_characters(token), -float(rank), _PIECE_NORMAL) for rank, token in enumerate(ranked)]
    pieces.append(("<unk>", 0.0, _PIECE_UNKNOWN))
    out = b"".join(
        _field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces)
    trainer = _field(3, _MODEL_BPE) + _field(4, len(pieces)) + _field(40, len(ranked))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return out + _field(2, trainer) + _field(3, normalizer)


def joined(tokens: list[bytes], ids: list[int] | None) -> bytes | None:
    """The bytes that ids stand for."""
    return None if ids is None else b"".join(map(tokens.__getitem__, ids))


class ByteBpe(dict):
    """Maps a stretch of text to its ids, as little-endian 32-bit integers."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.tokens = read_ranks(rank_file)
        self._ids = {token: i for i, token in enumerate(self.tokens)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(self.tokens))
        self._parts = regex.compile(pattern).findall

    def _part_ids(self, part: bytes) -> list[int]:
        whole = self._ids.get(part)
        return [whole] if whole is not None else self._model.encode(as_characters(part))

    def __missing__(self, stretch: str) -> bytes:
        ids = [i for part in self._parts(stretch) for i in self._part_ids(part.encode())]
        found = np.array(ids, dtype="<i4").tobytes()
        if len(stretch) <= LONGEST_REMEMBERED and len(self) < _REMEMBERED:
            self[stretch] = found
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, stretches(text))) if text else b""


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each whole text, an empty list for a missing or empty one.

    Strings that look like special tokens are ordinary text. ``rank_file`` has one base64 byte
    string and its rank per line and must be readable on every worker.
    """
    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = remembered(ByteBpe, rank_file, pattern)
        for texts in batches:
            yield int_lists([codec.encode(t) for t in texts.to_pylist()])

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Bytes that each list of ids stands for; NULL for a missing list. An id outside the vocabulary
    is an error."""
    @arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = remembered(read_ranks, rank_file)
        for lists in batches:
            yield pa.array([joined(tokens, x) for x in lists.to_pylist()], pa.binary())

    return data(ids)


def round_trip(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """For each whole text the number of its ids, ``ids`` as text (decimal, joined by commas), and ``decoded``,
    the bytes that these ids stand for: a check of a vocabulary on a corpus in one pass. A missing text
    counts as empty."""
    @arrow_udf("struct<n_tokens: bigint, ids: string, decoded: binary>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = remembered(ByteBpe, rank_file, pattern)
        for texts in batches:
            sizes, written, decoded = [], [], []
            for t in texts:
                ids = np.frombuffer(codec.encode(t.as_py()), dtype="<i4").tolist()
                sizes.append(len(ids))
                written.append(",".join(map(str, ids)))
                decoded.append(joined(codec.tokens, ids))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.binary())],
                ["n_tokens", "ids", "decoded"])
            release_buffers()

    return checked(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the bytes they decode to."""
    checked = round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = documents(spark, data_dir).select("doc_id", checked.alias("checked"))
    return docs.select(
        "doc_id", "checked.n_tokens", F.sha2(F.col("checked.ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("checked.decoded", 256).alias("decoded_sha256"))
