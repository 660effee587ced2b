"""Scoring texts under a bigram language model kept in a log-frequency Bloom filter.

The counts of all words and word pairs of a corpus are far larger than a worker's memory. The filter
keeps each count on a logarithmic scale: an item counted c times is entered once for every step of
the scale up to c, together with the step's number. Asking for one step after another until one is
missing gives the count back to within its step. For the most frequent items of each part the steps that they
were entered for are kept as well, so that asking starts behind those. The filter takes about ten bits an entry and
grows with the corpus. A small one is broadcast; the parts of a large one stay in a table, and what the texts ask is
sent to them. Smoothed probabilities follow from the counts it returns.

Exact word counts serve the plain unigram score that the model is compared with. Words that make up a
notable part of the corpus are few by definition and are looked up in the worker; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.tables import documents
from fieldledger.llm.text_columns import as_bytes
from fieldledger.llm.words import mix, ngram_hashes, split_words, word_hashes
from fieldledger.operators.common import materialize

# A larger filter is not broadcast but asked part by part, with the same results.
MOST_BROADCAST_BYTES = 1 << 27
# At most this many words can each make up more than its inverse of the corpus.
MOST_FREQUENT_WORDS = 1 << 21

_BITS_PER_ENTRY = 10
_PROBES = 5
_SCALE = 1.5
_LEAST_PARTS = 64
# Text whose counts go into one part of the filter, at most 16 MB; so parts grow in number, not in size.
PART_TEXT_BYTES = 1 << 26
# Items of each part whose steps are kept beside the filter, nine bytes each.
FREQUENT_ITEMS = 1 << 13
# Texts are handled in stretches of about so many bytes, which bounds a worker's memory.
_COUNTED_BYTES = 1 << 23
_SCORED_BYTES = 1 << 21
_KEY_BITS = np.uint64(40)
_KEY = np.uint64((1 << 40) - 1)
_STEP = np.uint64(0xD1B54A32D192ED03)
_WORD, _PAIR = np.uint64(0), np.uint64(1 << 40)
_PART_SHIFT = np.uint64(41)
# Weights of the word pair against the single word, each tried for a whole text.
_PAIR_WEIGHTS = (0.02, 0.4, 0.9)
_DISCOUNT = 0.5
# Columns of a part of the filter, and what stands for a part without items.
_FILTER = ("bits", "frequent", "entered")
_NO_PART = (bytes(8), b"", b"")
_NO_ANSWERS = pa.table({"dealt": pa.array([], pa.int64()), "kind": pa.array([], pa.int64()),
                        "hashes": pa.array([], pa.binary()), "counts": pa.array([], pa.binary())})
# No word holds white space, so the end of a text has a token of its own.
_END = b"\n"


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, of each token with the one before it, and the place of each
    text's first token. A text's tokens are its words and its end; the end also stands before it."""
    words, starts = [_END], []
    for text in texts:
        starts.append(len(words) - 1)
        words += split_words(text)
        words.append(_END)
    hashes = word_hashes(words)
    return hashes[1:], ngram_hashes(hashes, 2), np.array(starts, dtype=np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_SCORED_BYTES`` of text, the second column."""
    for batch in batches:
        sizes = np.array([len(text or b"") for text in as_bytes(batch.column(1))], dtype=np.int64)
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // _SCORED_BYTES)) + 1):
            if len(rows):
                yield batch.slice(int(rows[0]), len(rows))


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> _KEY_BITS) % np.uint64(parts)).astype(np.int64)


def _places(keys: np.ndarray, steps: np.ndarray, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The bits that stand for each key at its step of the scale, or at the only one given."""
    first = mix(keys + steps.astype(np.uint64) * _STEP)
    stride = mix(first) | np.uint64(1)
    for i in range(_PROBES):
        yield (first + np.uint64(i) * stride) % size


def _steps(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(_SCALE) + 1e-9).astype(np.int64)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one part of the filter, packed into bytes."""
    steps = _steps(counts) if len(counts) else np.zeros(0, dtype=np.int64)
    size = max(64, int(steps.sum()) * _BITS_PER_ENTRY) + 7 & ~7
    bits = np.zeros(size, dtype=bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        for place in _places(keys[steps >= step], np.array([step]), np.uint64(size)):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def most_frequent(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of the ``FREQUENT_ITEMS`` most frequent items of one part, and their steps."""
    if len(keys) > FREQUENT_ITEMS:
        top = np.argpartition(counts, -FREQUENT_ITEMS)[-FREQUENT_ITEMS:]
        keys, counts = keys[top], counts[top]
    order = np.argsort(keys)
    return keys[order], _steps(counts[order]).astype(np.uint8)


@dataclass(frozen=True)
class CountFilter:
    """All parts of the filter behind one another, with each part's first bit and its number of bits. ``frequent``
    has the part and key of the most frequent items as one number each, sorted, and ``entered`` their steps."""

    data: np.ndarray
    first: np.ndarray
    size: np.ndarray
    frequent: np.ndarray
    entered: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[bytes | pa.Buffer], frequent: Sequence[bytes | pa.Buffer] = (),
           entered: Sequence[bytes | pa.Buffer] = ()) -> CountFilter:
        size = np.array([8 * len(p) for p in parts], dtype=np.uint64)
        items = [np.frombuffer(keys, np.uint64) | np.uint64(part) << _PART_SHIFT for part, keys in enumerate(frequent)]
        return cls(np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(size) - size, size,
                   np.concatenate([np.empty(0, np.uint64), *items]), np.frombuffer(b"".join(entered), np.uint8))

    def _entered(self, part: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Steps that each item was entered for as far as they are known, 0 for all but frequent items."""
        steps = np.zeros(len(keys), dtype=np.uint8)
        if len(self.frequent):
            items = part.astype(np.uint64) << _PART_SHIFT | keys
            # Sorted questions are looked up several times faster.
            order = np.argsort(items)
            items = items[order]
            place = np.minimum(np.searchsorted(self.frequent, items), len(self.frequent) - 1)
            steps[order] = np.where(self.frequent[place] == items, self.entered[place], 0)
        return steps

    def counts(self, hashes: np.ndarray, kind: np.uint64) -> np.ndarray:
        """About how often each item was counted; 0 if never, but for a small share of false finds."""
        part = _part(hashes, len(self.size))
        keys, first, size = (hashes & _KEY) | kind, self.first[part], self.size[part]
        steps = self._entered(part, keys)
        asked = np.arange(len(hashes))
        while len(asked):
            found = np.ones(len(asked), dtype=bool)
            for place in _places(keys[asked], steps[asked] + 1, size[asked]):
                bit = first[asked] + place
                found &= (self.data[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            asked = asked[found]
            steps[asked] += 1
        lowest, next_lowest = (np.ceil(_SCALE ** (steps.astype(float) + i) - 1e-9) for i in (-1, 0))
        return np.where(steps > 0, np.maximum(1.0, (lowest + next_lowest - 1) / 2), 0.0)


def _short(keys: np.ndarray) -> bytes:
    """The low 40 bits of each key, five bytes each."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


_COUNTED = "part int, words binary, word_counts binary, pairs binary, more_pairs binary, more_counts binary"


def _count(parts: int):
    """Counts of words and pairs in a partition's texts, one row per part of the filter and stretch of text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(texts: list[bytes | None]) -> pa.RecordBatch:
            tokens, pairs, _ = _tokens(texts)
            words, n_words = np.unique(tokens, return_counts=True)
            pairs, n_pairs = np.unique(pairs, return_counts=True)
            out = []
            own, of_pair, once = _part(words, parts), _part(pairs, parts), n_pairs == 1
            by_word = np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own, minlength=parts))[:-1])
            by_pair = np.split(np.argsort(of_pair, kind="stable"), np.cumsum(np.bincount(of_pair, minlength=parts))[:-1])
            for part, (w, p) in enumerate(zip(by_word, by_pair)):
                single, more = p[once[p]], p[~once[p]]
                out.append((part, words[w].tobytes(), n_words[w].tobytes(), _short(pairs[single]),
                            _short(pairs[more]), n_pairs[more].tobytes()))
            kinds = [pa.int32()] + [pa.binary()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                names=[field.split()[0] for field in _COUNTED.split(", ")])

        waiting, size = [], 0
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                waiting.append(text)
                size += len(text or b"") + 1
                if size >= _COUNTED_BYTES:
                    yield rows(waiting)
                    waiting, size = [], 0
        if waiting:
            yield rows(waiting)
    return counted


def _merge(key: tuple, rows: pa.Table) -> pa.Table:
    """One part of the filter, and the exact counts of its words."""
    def joined(name: str) -> bytes:
        return b"".join(rows[name].to_pylist())
    words, counts = _summed(np.frombuffer(joined("words"), np.uint64), np.frombuffer(joined("word_counts"), np.int64))
    single = _long(joined("pairs"))
    pairs, n_pairs = _summed(
        np.concatenate([single, _long(joined("more_pairs"))]),
        np.concatenate([np.ones(len(single), np.int64), np.frombuffer(joined("more_counts"), np.int64)]))
    keys, times = np.concatenate([words & _KEY | _WORD, pairs | _PAIR]), np.concatenate([counts, n_pairs])
    bits = build_filter(keys, times)
    frequent, entered = most_frequent(keys, times)
    return pa.table({
        "part": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary()),
        "frequent": pa.array([frequent.tobytes()], pa.binary()), "entered": pa.array([entered.tobytes()], pa.binary()),
        "n_words": pa.array([len(words)], pa.int64()), "n_tokens": pa.array([int(counts.sum())], pa.int64()),
        "words": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(x, np.int64), pa.int64()) for x in (words, counts)], names=["word", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """The filter, exact totals, and the exact counts of all words as a table (word, n). ``filter`` is missing
    if it is too large to broadcast; ``bits`` has its ``n_parts`` parts as a table (part, bits, frequent, entered)."""

    filter: CountFilter | None
    bits: DataFrame
    n_parts: int
    n_tokens: int
    n_words: int
    words: DataFrame


@dataclass(frozen=True)
class Answers:
    """Counts that the filter gave for some words and pairs: by kind, their sorted hashes and the counts."""

    known: dict[int, tuple[np.ndarray, np.ndarray]]

    def counts(self, hashes: np.ndarray, kind: np.uint64) -> np.ndarray:
        known, counts = self.known[int(kind)]
        return counts[np.searchsorted(known, hashes)]


def _log_probabilities(counts: CountFilter | Answers, n_tokens: int, n_words: int, tokens: np.ndarray, pairs: np.ndarray,
                       starts: np.ndarray) -> np.ndarray:
    """A token's probability mixes its share after the token before it with its share of all tokens. Each known
    word gives up half a count, which unknown words get together. The weight of the pair suits copied and new
    texts differently, so a text's probability is the mean over several weights."""
    distinct, place = np.unique(tokens, return_inverse=True)
    count = counts.counts(distinct, _WORD)[place]
    distinct, place = np.unique(pairs, return_inverse=True)
    together = counts.counts(distinct, _PAIR)[place]
    before = np.concatenate(([0.0], count[:-1]))
    before[starts] = counts.counts(word_hashes([_END]), _WORD)[0]
    total = max(1, n_tokens)
    alone = np.where(count > 0, count - _DISCOUNT, max(1.0, _DISCOUNT * n_words)) / total
    follows = np.minimum(1.0, together / np.maximum(before, 1.0))
    by_weight = np.stack([
        np.add.reduceat(np.log10(np.where(before > 0, w * follows + (1 - w) * alone, alone)), starts)
        for w in _PAIR_WEIGHTS])
    best = by_weight.max(axis=0)
    return np.minimum(0.0, best + np.log10(np.mean(10.0 ** (by_weight - best), axis=0)))


def learn(docs: DataFrame, text: str = "text", most_broadcast_bytes: int = MOST_BROADCAST_BYTES,
          part_text_bytes: int = PART_TEXT_BYTES) -> LanguageModel:
    """Count every word and pair of all texts and put the counts into a filter that grows with them."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(_LEAST_PARTS, -(-size // part_text_bytes))
    merged = materialize(
        docs.select(F.col(text).alias("text")).mapInArrow(_count(parts), _COUNTED)
        .groupBy("part").applyInArrow(
            _merge, "part int, bits binary, frequent binary, entered binary, n_words bigint, n_tokens bigint, "
                    "words binary, counts binary"))
    size, n_words, n_tokens = (x or 0 for x in merged.agg(
        F.sum(F.octet_length("bits")), F.sum("n_words"), F.sum("n_tokens")).first())
    bits, whole = merged.select("part", *_FILTER), None
    if size <= most_broadcast_bytes:
        # As Arrow buffers, so that neither side of the driver holds the parts as rows too.
        rows = bits.toArrow()
        by_part = dict(zip(rows["part"].to_pylist(), zip(*([x.as_buffer() for x in rows[c]] for c in _FILTER))))
        whole = CountFilter.of(*zip(*(by_part.get(part, _NO_PART) for part in range(parts))))
    return LanguageModel(whole, bits, parts, n_tokens, n_words,
                         merged.select("words", "counts").mapInArrow(_word_counts, "word bigint, n bigint"))


def _scores_by_part(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """``text_id`` and ``score`` of every distinct text, with a filter that stays in its table.

    Texts are dealt into groups of about ``_COUNTED_BYTES``. Each group asks every part once for its distinct
    words and pairs, and is scored when the answers have come back.
    """
    n_parts, n_tokens, n_words = model.n_parts, model.n_tokens, model.n_words
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_id")).groupBy("text_id").agg(
        F.min("text").alias("text"))
    groups = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // _COUNTED_BYTES
    texts = texts.withColumn("dealt", F.pmod(F.xxhash64("text_id"), F.lit(groups)))

    def questions(key: tuple, rows: pa.Table) -> pa.Table:
        tokens, pairs, _ = _tokens(as_bytes(rows["text"]))
        out = []
        for kind, hashes in ((_WORD, np.unique(tokens)), (_PAIR, np.unique(pairs))):
            own = _part(hashes, n_parts)
            ends = np.cumsum(np.bincount(own, minlength=n_parts))[:-1]
            out += [(key[0].as_py(), part, int(kind), asked.tobytes())
                    for part, asked in enumerate(np.split(hashes[np.argsort(own, kind="stable")], ends)) if len(asked)]
        return pa.table([pa.array(column, kind) for column, kind in zip(
            zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))], names=["dealt", "part", "kind", "hashes"])

    def answered(asked: pa.Table, part: pa.Table) -> pa.Table:
        own = CountFilter.of(*([part[c][0].as_py()] for c in _FILTER) if len(part) else ([x] for x in _NO_PART))
        counts = [own.counts(np.frombuffer(hashes, np.uint64), np.uint64(kind)).tobytes()
                  for kind, hashes in zip(asked["kind"].to_pylist(), asked["hashes"].to_pylist())]
        return asked.select(["dealt", "kind", "hashes"]).append_column("counts", pa.array(counts, pa.binary()))

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = {}
        for kind in (int(_WORD), int(_PAIR)):
            own = answers.filter(pc.equal(answers["kind"], kind))
            hashes = np.frombuffer(b"".join(own["hashes"].to_pylist()), np.uint64)
            order = np.argsort(hashes)
            known[kind] = hashes[order], np.frombuffer(b"".join(own["counts"].to_pylist()), np.float64)[order]
        scores = _log_probabilities(Answers(known), n_tokens, n_words, *_tokens(as_bytes(rows["text"])))
        return pa.table({"text_id": rows["text_id"], "score": pa.array(scores, pa.float64())})

    asked = texts.groupBy("dealt").applyInArrow(questions, "dealt bigint, part int, kind bigint, hashes binary")
    answers = asked.groupBy("part").cogroup(model.bits.groupBy("part")).applyInArrow(
        lambda left, right: answered(left, right) if len(left) else _NO_ANSWERS,
        "dealt bigint, kind bigint, hashes binary, counts binary")
    return texts.groupBy("dealt").cogroup(answers.groupBy("dealt")).applyInArrow(scored, "text_id bigint, score double")


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Score every whole text; missing and empty ones consist of their end only.

    Returns the struct ``row`` with the columns of ``docs`` but the text, ``n_tokens``, ``n_known`` (tokens seen in
    the training texts), ``base_score`` (decimal logarithm of the text's probability under add-one
    smoothed word counts) and ``score`` (the same under the model). Every row stays, repeated ones too.
    """
    spark = docs.sparkSession
    least = max(1, model.n_tokens // MOST_FREQUENT_WORDS)
    found = model.words.filter(F.col("n") >= least).toArrow()
    frequent = np.stack([found["word"].to_numpy(), found["n"].to_numpy()])
    frequent = np.ascontiguousarray(frequent[:, np.argsort(frequent[0])])
    shared = spark.sparkContext.broadcast((model.filter, frequent))
    n_tokens, n_words = model.n_tokens, model.n_words

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, (words, times) = shared.value
        for batch in _stretches(batches):
            tokens, pairs, starts = _tokens(as_bytes(batch.column(1)))
            lengths = np.diff(np.append(starts, len(tokens)))
            ids = tokens.view(np.int64)
            place = np.minimum(np.searchsorted(words, ids), max(0, len(words) - 1))
            known = words[place] == ids if len(words) else np.zeros(len(ids), dtype=bool)
            logs = np.add.reduceat(np.where(known, np.log10((times[place] if len(words) else 0) + 1.0), 0.0), starts)
            del place
            offsets = np.concatenate(([0], np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))))
            scores = (np.zeros(len(starts)) if counts is None
                      else _log_probabilities(counts, n_tokens, n_words, tokens, pairs, starts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(lengths, pa.int64()),
                pa.array(np.add.reduceat(known, starts, dtype=np.int64), pa.int64()),
                pa.array(logs, pa.float64()),
                pa.array(scores, pa.float64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[~known], pa.int64()))],
                names=["row", "text_id", "n_tokens", "known", "logs", "score", "rare"])

    row = F.struct(*[F.col(c) for c in docs.columns if c != text])
    rows = docs.select(row.alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("text_id"))
    kind = rows.schema["row"].dataType.simpleString()
    first = materialize(rows.mapInArrow(
        scored, f"row {kind}, text_id bigint, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>")
        .withColumn("number", F.monotonically_increasing_id()))
    if model.filter is None:
        first = first.drop("score").join(_scores_by_part(docs, model, text), "text_id")
    # A rare word is by definition on few rows, so this join has no hot keys.
    rare = (first.select("number", F.explode("rare").alias("word")).join(model.words, "word")
            .groupBy("number").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    zero = F.lit(0)
    return first.drop("rare").join(rare, "number", "left").select(
        "row", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * log10(n_tokens + n_words + 1)).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of the corpus. The rest, chosen by a
    checksum of the document's id, is marked as held out."""
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    model = learn(docs.filter(~F.col("held_out")))
    return score(docs, model).select("row.*", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score")
