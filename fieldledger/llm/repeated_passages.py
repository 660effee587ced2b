"""Removal of passages that repeat across documents.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash, all of them from one pass
of running sums. A window repeats if its hash also occurs in a document with a smaller id. Repeated
windows of a document merge into the longest possible intervals, and their words go, so each passage
stays once: in the document with the smallest id.

Documents are cut into blocks by ranges of ids. A block sends each hash once, however many of its
documents share the window, to the task that compares this part of the hash values over all blocks, and
gets back one bit for each: whether an earlier block has it too. So a passage that a third of all
documents contain is still only one value from each block.

Hashes have 64 bits. Among a billion different windows, two share one with a probability of about 3 %.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.ranges import with_range
from fieldledger.llm.tables import documents
from fieldledger.llm.text_columns import as_bytes
from fieldledger.llm.words import mix, word_hashes
from fieldledger.llm.worker_memory import release_buffers

WINDOW_WORDS = 13
# Text of one block; about a million words.
BLOCK_BYTES = 6 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_NO_ID = (1 << 63) - 1
_CLEANED = "key bigint, n_words bigint, spans array<struct<start: bigint, length: bigint>>, text string"


def _powers(base: int | np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``n`` word hashes, in order."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _powers(_INVERSE, len(hashes) - n + 1))


def pack(rising: np.ndarray) -> bytes:
    """Rising 64-bit values as their differences, equal places of all values side by side. Most
    leading places are then zero, which Spark's compression of shuffled data removes."""
    steps = np.diff(rising, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


class _Block:
    """The documents of one block in order of their ids, with the hashes of their windows."""

    def __init__(self, rows: pa.Table, n: int):
        rows = rows.sort_by("key")
        self.keys = rows["key"].to_numpy()
        self.words: list[bytes] = []
        ends = [0]
        for text in (t for chunk in rows["text"].chunks for t in as_bytes(chunk)):
            self.words += text.split() if text else ()
            ends.append(len(self.words))
        self.ends = np.array(ends)
        document = np.repeat(np.arange(len(self.keys)), np.diff(self.ends))
        # Windows that begin in one document and end in another don't count.
        whole = document[:len(document) - n + 1] == document[n - 1:] if len(document) >= n else np.empty(0, bool)
        self.starts = np.flatnonzero(whole)
        self.hashes = window_hashes(word_hashes(self.words), n)[self.starts]
        self.owner = self.keys[document[self.starts]]


def _limits(distinct: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash values begins among rising ones."""
    firsts = [-(-(i << 64) // parts) for i in range(parts)]
    return np.append(np.searchsorted(distinct, np.array(firsts, dtype=np.uint64)), len(distinct))


def _sent(n: int, parts: int):
    def sent(key: tuple, rows: pa.Table) -> pa.Table:
        """The distinct window hashes of a block, by part."""
        distinct = np.unique(_Block(rows, n).hashes)
        at = _limits(distinct, parts)
        filled = np.flatnonzero(np.diff(at))
        release_buffers()
        return pa.table({
            "part": pa.array(filled, pa.int64()),
            "block": pa.array([key[0].as_py()] * len(filled), pa.int64()),
            "hashes": pa.array([pack(distinct[at[i]:at[i + 1]]) for i in filled], pa.binary())})
    return sent


def _known_earlier(key: tuple, rows: pa.Table) -> pa.Table:
    """For each block that sent hashes of this part: a bit for each, set if an earlier block has it."""
    rows = rows.sort_by("block")
    sent = [unpack(data) for data in rows["hashes"].to_pylist()]
    ends = np.cumsum([len(hashes) for hashes in sent])
    hashes = np.concatenate(sent)
    known = np.ones(len(hashes), dtype=bool)
    # The first of equal values is the one of the earliest block.
    known[np.unique(hashes, return_index=True)[1]] = False
    return pa.table({
        "block": rows["block"],
        "part": rows["part"],
        "known": pa.array([np.packbits(bits).tobytes() for bits in np.split(known, ends[:-1])], pa.binary())})


def _cleaned(n: int, parts: int):
    def cleaned(_: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of a block without the words of repeated windows."""
        block = _Block(rows, n)
        distinct, first, place = np.unique(block.hashes, return_index=True, return_inverse=True)
        at = _limits(distinct, parts)
        earlier = np.zeros(len(distinct), dtype=bool)
        for part, bits in zip(answers["part"].to_pylist(), answers["known"].to_pylist()):
            size = at[part + 1] - at[part]
            earlier[at[part]:at[part + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
        repeated = block.starts[earlier[place] | (block.owner[first][place] < block.owner)]
        steps = np.zeros(len(block.words) + 1, dtype=np.int64)
        steps[repeated] += 1
        steps[repeated + n] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        spans, texts = [], []
        for begin, end in zip(block.ends, block.ends[1:]):
            edges = np.flatnonzero(np.diff(gone[begin:end], prepend=False, append=False))
            spans.append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
            kept = np.concatenate([[0], edges, [end - begin]]).reshape(-1, 2) + begin
            texts.append(b" ".join([word for a, b in kept.tolist() for word in block.words[a:b]]))
        release_buffers()
        return pa.table({
            "key": pa.array(block.keys, pa.int64()),
            "n_words": pa.array(np.diff(block.ends), pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            "text": pa.array(texts, pa.binary()).cast(pa.string())})
    return cleaned


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document without the passages that a document with a smaller key has too.

    Returns ``key``, ``n_words`` (before), ``spans`` (the removed intervals: first word, counted from 0, and
    number of words) and ``text`` (the other words, joined by one space). Windows are judged on the given
    texts, not on what is left of them. A word is a run of characters other than white space, unchanged.

    ``key`` is a whole number. Rows without one come after all others. Rows with equal keys, or without
    keys, don't remove each other's passages; each comes back. A missing or empty text has no words. Other
    columns are ignored.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    placed = with_range(rows, "key", blocks, "block")
    answers = (placed.groupBy("block").applyInArrow(_sent(window, blocks), "part bigint, block bigint, hashes binary")
               .groupBy("part").applyInArrow(_known_earlier, "block bigint, part bigint, known binary"))
    cleaned = (placed.groupBy("block").cogroup(answers.groupBy("block"))
               .applyInArrow(_cleaned(window, blocks), _CLEANED))
    return cleaned.withColumn("key", F.when(F.col("key") < _NO_ID, F.col("key"))).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, how many of its words repeat earlier documents, and a digest of the rest."""
    cleaned = without_repeats(documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"]).alias("n_removed"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "spans")
