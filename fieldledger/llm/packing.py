"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents longer than a window give whole windows first. Of what remains, each window takes the
longest piece left and then the set of other pieces that fills it closest to its capacity: a
dynamic programme over the lengths still in stock keeps all reachable sums as the bits of one
integer, and walking back through it tells how many pieces of each length to take. The same
choice serves as many windows as the stock allows. Where no set fills a window, one piece is cut
to close the gap, so windows are always full. The last tokens, fewer than a window, are cut into
sequences of power-of-two lengths, which need no padding either.

Tokenising and packing happen in one pass over each partition, without a shuffle: a task packs
``batch_tokens`` tokens at a time, which bounds its memory whatever the partition holds.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fieldledger.llm.byte_bpe import stretches
from fieldledger.llm.tables import documents, tokenizer_file
from fieldledger.llm.worker_memory import LONGEST_REMEMBERED, release_buffers, remembered

WINDOW = 1024
BATCH_TOKENS = 1 << 23
_ROWS_PER_BATCH = 8192
_REMEMBERED = 1 << 20

# A stretch of a document: its number in the batch, first token, and token after the last.
Piece = tuple[int, int, int]


def closest_fill(stock: list[int], room: int) -> list[tuple[int, int]]:
    """Lengths and how many of each to take so that their sum comes closest to ``room`` from below.

    ``stock[n]`` is the number of pieces of length n.
    """
    reached, steps, full = 1, [], 1 << room
    for length in range(min(room, len(stock) - 1), 0, -1):
        left = min(stock[length], room // length)
        if left:
            steps.append((length, reached))
            copies = 1
            while left:
                copies = min(copies, left)
                reached |= reached << length * copies
                left -= copies
                copies *= 2
            reached &= 2 * full - 1
            if reached & full:
                break
    total, taken = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        count = 0
        while not before >> total & 1:
            total -= length
            count += 1
        if count:
            taken.append((length, count))
    return taken


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[Piece]]:
    """Spread documents of the given token counts over windows; each inner list fills one in order."""
    windows: list[list[Piece]] = []
    shelves: list[list[Piece]] = [[] for _ in range(window)]
    for doc, length in enumerate(lengths):
        whole = length - length % window
        windows += [[(doc, start, start + window)] for start in range(0, whole, window)]
        if length > whole:
            shelves[length - whole].append((doc, whole, length))
    stock = [len(shelf) for shelf in shelves]
    left = sum(length * count for length, count in enumerate(stock))
    longest = window - 1
    while left >= window:
        while not stock[longest]:
            longest -= 1
        stock[longest] -= 1
        choice = closest_fill(stock, window - longest)
        stock[longest] += 1
        need = dict(choice)
        need[longest] = need.get(longest, 0) + 1
        gap = window - sum(length * count for length, count in need.items())
        for _ in range(1 if gap else min(stock[length] // count for length, count in need.items())):
            filled = [shelves[length].pop() for length, count in need.items() for _ in range(count)]
            for length, count in need.items():
                stock[length] -= count
            if gap:
                donor = next(n for n in range(window - 1, 0, -1) if stock[n])
                doc, start, end = shelves[donor].pop()
                stock[donor] -= 1
                filled.append((doc, start, start + gap))
                shelves[donor - gap].append((doc, start + gap, end))
                stock[donor - gap] += 1
            windows.append(filled)
            left -= window
    rest = [piece for shelf in reversed(shelves) for piece in shelf]
    while left:
        size = 1 << left.bit_length() - 1
        filled, room = [], size
        while room:
            doc, start, end = rest.pop(0)
            cut = min(end, start + room)
            filled.append((doc, start, cut))
            room -= cut - start
            if cut < end:
                rest.insert(0, (doc, cut, end))
        windows.append(filled)
        left -= size
    return windows


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file for whole texts. A process keeps it, as the library never gives back the
    memory of the words that a tokenizer has seen."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class TextIds(dict):
    """Token ids of texts under a tokenizer file, as little-endian unsigned 32-bit integers.

    Byte-level vocabularies that split texts at words always begin a new part at a space before a
    sign, so the ids of each such stretch are remembered; other vocabularies get whole texts.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self._tokenizer = _tokenizer(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        split = parts["pre_tokenizer"] or {}
        self._by_stretch = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
            and not parts["normalizer"]
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in parts["added_tokens"]))
        # A byte-level vocabulary writes each byte as one character; added tokens are written as they are.
        sizes = {i: len(token) for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {t["id"]: len(t["content"].encode()) for t in parts["added_tokens"]}
        self._n_bytes = np.zeros(max(sizes, default=0) + 1, dtype=np.int64)
        self._n_bytes[list(sizes)] = list(sizes.values())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _ids_of_each(self, cut: list[str]) -> list[bytes]:
        """Ids of different stretches of one text, in their order there. They are encoded as one text, which
        is much faster, and told apart by the bytes that their tokens stand for."""
        ids = self._ids("".join(cut))
        token_ends = np.cumsum(self._n_bytes[ids])
        ends = np.cumsum([len(s.encode()) for s in cut])
        last = np.searchsorted(token_ends, ends)
        if not len(ids) or token_ends[-1] != ends[-1] or (token_ends[last] != ends).any():
            return [self._ids(s).tobytes() for s in cut]  # the vocabulary lacks some byte
        data, stops = ids.tobytes(), (4 * last + 4).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._by_stretch:
            return self._ids(text).tobytes()
        cut = stretches(text)
        found = list(map(self.get, cut))
        if None in found:
            new = list(dict.fromkeys([s for s, ids in zip(cut, found) if ids is None]))
            known = dict(zip(new, self._ids_of_each(new)))
            found = [known[s] if ids is None else ids for s, ids in zip(cut, found)]
            if len(self) < _REMEMBERED:
                self.update((s, ids) for s, ids in known.items() if len(s) <= LONGEST_REMEMBERED)
        return b"".join(found)


def pack(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", window: int = WINDOW,
         end_id: int = 0, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Tokenise each whole text, end it with ``end_id`` and pack all of them into windows.

    Returns one row per piece of a document: the ``key`` column, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (tokens of the document with its end), ``sequence_id`` and ``offset`` (place in the sequence).
    Every token is in exactly one piece. Missing and empty texts have only their end. Rows with
    equal or missing keys are packed separately; other columns are left out.
    """
    name = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset"}
    if key in name:
        raise ValueError(f"rename the key column {key!r}; the result has a column of that name")
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def laid_out(keys: pa.Array, ids: list[bytes], first: int) -> Iterator[pa.RecordBatch | int]:
        """The batch's pieces, then the number of sequences made."""
        windows = pack_lengths([len(x) // 4 for x in ids], window)
        rows = [(doc, start, stop, first + n, offset)
                for n, filled in enumerate(windows)
                for (doc, start, stop), offset in zip(filled, np.cumsum([0] + [b - a for _, a, b in filled]))]
        for at in range(0, len(rows), _ROWS_PER_BATCH):
            doc, start, stop, sequence, offset = (list(x) for x in zip(*rows[at:at + _ROWS_PER_BATCH]))
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()),
                pa.array([b - a for a, b in zip(start, stop)], pa.int64()),
                pa.array([ids[d][4 * a:4 * b] for d, a, b in zip(doc, start, stop)], pa.binary()),
                pa.array([len(ids[d]) // 4 for d in doc], pa.int64()), pa.array(sequence, pa.int64()),
                pa.array(offset, pa.int64())], names=schema.names)
        yield len(windows)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(TextIds, tokenizer_path)
        # The partition's number keeps sequence ids apart between tasks and equal when one is repeated.
        next_id = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        size = 0
        for batch in batches:
            begin = 0
            for row, value in enumerate(batch.column(1).to_pylist()):
                ids.append(encoder.encode(value) + end)
                size += len(ids[-1]) // 4
                if size >= batch_tokens:
                    keys.append(batch.column(0).slice(begin, row + 1 - begin))
                    for out in laid_out(pa.concat_arrays(keys), ids, next_id):
                        if isinstance(out, int):
                            next_id += out
                        else:
                            yield out
                    keys, ids, size, begin = [], [], 0, row + 1
            keys.append(batch.column(0).slice(begin))
        if ids:
            yield from (out for out in laid_out(pa.concat_arrays(keys), ids, next_id) if not isinstance(out, int))
        release_buffers()

    return docs.select(F.col(key), F.col(text)).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of the whole corpus in training sequences of 1,024 tokens: each piece's document, place
    and sequence, with a checksum of its ids."""
    pieces = pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
