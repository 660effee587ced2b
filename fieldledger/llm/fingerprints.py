"""MinHash fingerprints of documents, and near-duplicate pairs found through them.

A fingerprint is the smallest value of each of many hash permutations over a text's five-word
shingles. Two texts agree in a position as often as their shingle sets overlap, so the share of
equal positions estimates their Jaccard similarity, with a standard error of at most 0.045.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.similarity_join import comparisons, overlap_counter, shingles_from
from fieldledger.llm.text_columns import as_bytes
from fieldledger.llm.words import shingle_set
from fieldledger.operators.common import materialize

PERMUTATIONS = 128
SHINGLE_WORDS = 5
SIMILARITY = 0.75
ROWS_PER_BAND = 4
# Hexadecimal digits of one position in a fingerprint.
DIGITS = 4

_BLOCK = 4096
# Odd factors and offsets make x -> a * x + b a permutation of the 32-bit values.
_RANDOM = np.random.default_rng(20_240_117)
_FACTORS = _RANDOM.integers(0, 1 << 31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of every permutation over 64-bit shingle hashes; all ones for an empty set."""
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), _BLOCK):
        least = np.minimum(least, (_FACTORS * values[at:at + _BLOCK] + _OFFSETS).min(axis=1))
    return least


def text_fingerprint(text: bytes | None) -> str:
    """Fingerprint of a whole UTF-8 text in hexadecimal."""
    return (signature(shingle_set(text, SHINGLE_WORDS)) >> np.uint32(16)).astype(">u2").tobytes().hex()


def agreement(a: str, b: str) -> float:
    """Share of equal positions of two fingerprints, from 0 to 1."""
    return float((np.frombuffer(a.encode(), f"S{DIGITS}") == np.frombuffer(b.encode(), f"S{DIGITS}")).mean())


@arrow_udf(T.StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each whole text in hexadecimal; equal texts have equal ones. Missing, empty and
    white-space texts share one fingerprint. Texts of under five words count as one shingle."""
    for texts in batches:
        yield pa.array([text_fingerprint(t) for t in as_bytes(texts)], pa.string())


@arrow_udf(T.DoubleType())
def likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Share of equal positions of two fingerprints, from 0 to 1; NULL if either is missing."""
    for pairs in batches:
        left, right = (side.to_pylist() for side in pairs)
        yield pa.array([None if a is None or b is None else agreement(a, b) for a, b in zip(left, right)], pa.float64())


@arrow_udf(T.DoubleType())
def jaccard(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Exact Jaccard similarity of the shingle sets of two texts; 0 if either has no words."""
    for pairs in batches:
        out = []
        for a, b in zip(*(as_bytes(side) for side in pairs)):
            x, y = shingle_set(a, SHINGLE_WORDS), shingle_set(b, SHINGLE_WORDS)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(shared / (len(x) + len(y) - shared) if shared else 0.0)
        yield pa.array(out, pa.float64())


def bands(print_column: Column, rows: int = ROWS_PER_BAND) -> Column:
    """The bands of a fingerprint: hashes of ``rows`` neighbouring positions with their place."""
    width = rows * DIGITS
    return F.transform(
        F.sequence(F.lit(0), F.lit(PERMUTATIONS // rows - 1)),
        lambda i: F.xxhash64(i, F.substring(print_column, i * width + 1, F.lit(width))))


def joining_pairs(sets: list[np.ndarray], leader: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets through which every two similar sets are joined, directly or by others."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    everyone = np.arange(len(sets))
    overlaps = overlap_counter(sets)

    def similar(rows: np.ndarray) -> np.ndarray:
        shared = overlaps(rows, everyone)
        return shared / (sizes[rows][:, None] + sizes - shared) >= similarity

    follows = similar(np.array([leader]))[0]
    follows[leader] = False
    left, right = [everyone[follows]], [np.full(follows.sum(), leader)]
    front, waiting = np.append(everyone[follows], leader), everyone[~follows & (everyone != leader)]
    links = similar(waiting)
    while len(waiting):
        near = links[:, front]
        reached = near.any(axis=1)
        if reached.any():
            left.append(waiting[reached])
            right.append(front[near[reached].argmax(axis=1)])
        else:
            reached[0] = True
        front, waiting, links = waiting[reached], waiting[~reached], links[~reached]
    return np.concatenate(left), np.concatenate(right)


def _pairs(similarity: float):
    def pairs(_: tuple, rows: pa.Table) -> pa.Table:
        """The joining pairs among the texts of one pair of blocks."""
        ids = rows["set_id"].to_numpy()
        leader = int(np.argmax(ids == rows["leader"][0].as_py()))
        a, b = joining_pairs([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"].to_pylist()], leader, similarity)
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})
    return pairs


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Texts that nearly repeat another one: one row per key and ``near_key``, with their ``jaccard``.

    Texts with equal fingerprints form a class led by its smallest key. All classes that share a band are
    compared on their whole texts, in blocks of bounded size. Of a large group of similar texts not every
    pair is returned, but enough of them to join any two similar texts, directly or through others. Rows
    without a key or without words take no part; of texts with equal keys the most similar count. A pair of
    similarity 0.75 shares one of the 32 bands with a probability above 0.9999.
    """
    prints = materialize(
        docs.filter(F.col(key).isNotNull() & F.col(text).rlike(r"[^\x20\x09-\x0D]"))
        .select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), fingerprint(F.col(text)).alias("print"),
                # A text has at most one word for every two characters.
                F.ceil((F.length(text) + 1) / 2).alias("n_shingles")))
    classes = prints.groupBy("print").agg(F.min(F.struct("key", "text_id", "n_shingles")).alias("first")).select(
        "print", F.xxhash64("print").alias("set_id"), "first.*")
    same = (prints.select("key", "print").join(classes.select("print", F.col("key").alias("near_key")), "print")
            .filter("key <> near_key").select("key", "near_key"))
    banded = classes.select("key", "set_id", "n_shingles", F.explode(bands(F.col("print"))).alias("band"))
    first = banded.groupBy("band").agg(
        F.min(F.struct("key", "set_id"))["set_id"].alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = materialize(banded.join(first, "band").select("leader", "set_id", "n_shingles").distinct())
    shingles = shingles_from(docs, text, classes.select("set_id", "text_id"), SHINGLE_WORDS)
    found, tasks = comparisons(members, shingles, round(100 * similarity, 6))
    pairs = found.union(tasks.join(shingles(tasks), "set_id").groupBy("leader", "left", "right")
                        .applyInArrow(_pairs(similarity), "a bigint, b bigint")).distinct()
    near = (pairs.join(classes.select(F.col("set_id").alias("a"), F.col("key").alias("a_key")), "a")
            .join(classes.select(F.col("set_id").alias("b"), F.col("key").alias("b_key")), "b")
            .filter("a_key <> b_key")
            .select(F.greatest("a_key", "b_key").alias("key"), F.least("a_key", "b_key").alias("near_key")))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    verified = (same.union(near).distinct()
                .join(texts, "key")
                .join(texts.select(F.col("key").alias("near_key"), F.col("text").alias("near_text")), "near_key")
                .groupBy("key", "near_key").agg(F.max(jaccard("text", "near_text")).alias("jaccard")))
    return verified.filter(F.col("jaccard") >= similarity).withColumnRenamed("key", key)
