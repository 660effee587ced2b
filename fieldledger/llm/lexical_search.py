"""Ranked search for the documents that share the most telling terms with a question.

The corpus is indexed in segments of bounded size. For each term, a segment lists the documents that hold
it and how often. A question is answered in every segment, and the best answers of all segments merge.

Within a segment two ways of reading lists are combined. The short lists are read term by term and summed
into accumulators. These then act as one more list, with the largest sum as its bound, beside the long lists,
which are read document by document: as soon as the bounds of some lists together can't lift a document into
the answers, these lists are only asked for documents that others have brought up, and skip all the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.tables import documents
from fieldledger.llm.text_columns import as_bytes
from fieldledger.llm.worker_memory import release_buffers
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.sources.tables import read_table

RESULTS = 10
# Terms, with repeats, of one segment, and questions that are answered together.
SEGMENT_TERMS = 1 << 22
BLOCK_QUESTIONS = 1024
# Entries of short lists that are summed first, and documents that the long lists are read for at once.
ACCUMULATED = 4096
RUN = 1024

# Letters, digits and all signs beyond ASCII form terms; A to Z become lower-case.
_SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_INDEX = "segment bigint, term string, documents binary, counts binary, total bigint"
# Stands for all documents of a segment: their ids and numbers of terms. No term is empty.
_ALL = ""


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a whole UTF-8 text, in order."""
    return text.translate(_SIGNS).split() if text else []


@arrow_udf(T.ArrayType(T.StringType()))
def distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted({t.decode() for t in terms(text)}) for text in as_bytes(texts)], pa.list_(pa.string()))


class _Numbers(dict):
    """Numbers terms in the order in which they are first met."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


class _Segment:
    def __init__(self) -> None:
        self.numbers, self.ids, self.found, self.size = _Numbers(), [], [], 0

    def add(self, doc_id: int, text: bytes | None) -> None:
        found = [self.numbers[t] for t in terms(text)]
        if found:
            self.ids.append(doc_id)
            self.found.append(np.array(found, dtype=np.int32))
            self.size += len(found)

    def rows(self, number: int) -> pa.RecordBatch:
        """One row per term, and one for all documents. Documents are numbered by rising id."""
        ids, lengths = np.array(self.ids, dtype=np.int64), np.array([len(f) for f in self.found], dtype=np.int32)
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        entries, counts = np.unique(
            np.concatenate(self.found).astype(np.int64) * len(ids) + np.repeat(place, lengths), return_counts=True)
        limits = np.searchsorted(entries, np.arange(len(self.numbers) + 1) * len(ids))

        def lists(values: np.ndarray, whole: np.ndarray) -> pa.Array:
            ends = np.append(limits * 4, limits[-1] * 4 + whole.nbytes).astype(np.int32)
            data = pa.py_buffer(values.astype(np.int32).tobytes() + whole.tobytes())
            return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])

        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(limits), number)),
            pa.array([*self.numbers, _ALL.encode()], pa.binary()).cast(pa.string()),
            lists(entries % len(ids), ids[order]), lists(counts, lengths[order]),
            pa.array(np.append(np.diff(limits), self.size))], names=[c.split()[0] for c in _INDEX.split(", ")])


def _indexed(segment_terms: int):
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        segment = _Segment()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                segment.add(doc_id, text)
                if segment.size >= segment_terms:
                    yield segment.rows(number)
                    number, segment = number + 1, _Segment()
        if segment.size:
            yield segment.rows(number)
        release_buffers()
    return indexed


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0, and these; of equal ones the first documents.

    Each list has rising document numbers and what they score.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(found) for found, _ in lists]), ACCUMULATED, side="right"))
    if short > 1:
        found, place = np.unique(np.concatenate([x for x, _ in lists[:short]]), return_inverse=True)
        sums = np.zeros(len(found), dtype=np.int64)
        np.add.at(sums, place, np.concatenate([scores for _, scores in lists[:short]]))
        lists = [(found, sums), *lists[short:]]
    lists.sort(key=lambda x: x[1].max())
    # The most that the first lists can add together.
    reach = np.cumsum([scores.max() for _, scores in lists])
    best, best_scores, least = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0
    end = max(int(found[-1]) for found, _ in lists) + 1
    for start in range(0, end, RUN):
        asked_only = int(np.searchsorted(reach, least, side="right"))
        if asked_only == len(lists):
            break
        sums = np.zeros(RUN, dtype=np.int64)
        for found, scores in lists[asked_only:]:
            a, b = np.searchsorted(found, (start, start + RUN))
            sums[found[a:b] - start] += scores[a:b]
        run = np.flatnonzero(sums)
        totals = sums[run]
        for i in range(asked_only - 1, -1, -1):
            hopeful = totals + reach[i] > least
            run, totals = run[hopeful], totals[hopeful]
            if not len(run):
                break
            found, scores = lists[i]
            at = np.minimum(np.searchsorted(found, run + start), len(found) - 1)
            totals = totals + np.where(found[at] == run + start, scores[at], 0)
        better = totals > least
        if better.any():
            best = np.concatenate([best, run[better] + start])
            best_scores = np.concatenate([best_scores, totals[better]])
            order = np.lexsort((best, -best_scores))[:k]
            best, best_scores = best[order], best_scores[order]
            least = int(best_scores[-1]) if len(best) == k else 0
    return best, best_scores


def _answered(k: int, n_documents: int, n_terms: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def answered(_: tuple, rows: pa.Table) -> pa.Table:
        """The best documents of one segment for each question of one block."""
        lists: dict[int, list] = {}
        rows = rows.sort_by("term")
        columns = [rows[c].to_pylist() for c in ("documents", "counts", "weight", "questions")]
        ids, lengths = np.frombuffer(columns[0][0], np.int64), np.frombuffer(columns[1][0], np.int32).astype(np.int64)
        spread = 8 * (10 + 90 * lengths * n_documents // n_terms)
        for found, counts, weight, questions in list(zip(*columns))[1:]:
            found, counts = np.frombuffer(found, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
            scores = weight * (1_000_000_000 * counts // (1000 * counts + spread[found]))
            for question in questions:
                lists.setdefault(question, []).append((found, scores))
        out = [(question, *best_documents(own, k)) for question, own in lists.items()]
        empty = [np.empty(0, dtype=np.int64)]
        return pa.table({
            "question": pa.array(np.repeat([q for q, _, _ in out], [len(d) for _, d, _ in out]), pa.int64()),
            "found": pa.array(ids[np.concatenate([d for _, d, _ in out] or empty)], pa.int64()),
            "score": pa.array(np.concatenate([s for _, _, s in out] or empty), pa.int64())})
    return answered


def search(docs: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text", question_key: str = "item_id",
           question_text: str = "text", results: int = RESULTS, segment_terms: int = SEGMENT_TERMS) -> DataFrame:
    """The ``results`` best documents for each question: its key, ``rank`` (from 1), the document's key and ``score``.

    A term that is rare in the corpus weighs more, repeats of a term in a document count less and less, and terms
    of long documents count less (BM25 in whole numbers: k1 is 0.8, b is 0.9). Each term of a question counts once.
    Only documents with a score above 0 come back; of equal ones those with lower keys come first.

    Keys are whole numbers. Rows without a key are left out on both sides, and so are missing texts and those
    without terms. Documents with equal keys are ranked each for itself; questions with equal keys are one question
    with the terms of all. Other columns are ignored.
    """
    asked = (questions.select(F.col(question_key).cast("long").alias("question"), distinct_terms(question_text).alias("terms"))
             .filter("question IS NOT NULL").select("question", F.explode("terms").alias("term")).distinct())
    wanted = asked.select("term").distinct().union(docs.sparkSession.createDataFrame([(_ALL,)], "term string"))
    index = materialize(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key IS NOT NULL")
        .mapInArrow(_indexed(segment_terms), _INDEX).join(bounded_broadcast(wanted), "term", "left_semi"))
    whole = index.filter(F.col("term") == _ALL).agg(F.sum(F.length("documents") / 8).cast("long"), F.sum("total")).first()
    n_documents, n_terms = whole[0] or 0, whole[1] or 1
    weights = (index.filter(F.col("term") != _ALL).groupBy("term").agg(F.sum("total").alias("n")).select(
        "term", F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.col("n") + 1))).alias("weight")))
    blocks = max(1, math.ceil(asked.select("question").distinct().count() / BLOCK_QUESTIONS))
    # At most BLOCK_QUESTIONS questions on average ask for a term in a block.
    asking = (asked.withColumn("block", F.pmod(F.xxhash64("question"), F.lit(blocks))).groupBy("block", "term")
              .agg(F.collect_list("question").alias("questions")).join(weights, "term").select(
                  "block", "term", "weight", "questions"))
    every = docs.sparkSession.range(blocks).select(
        F.col("id").alias("block"), F.lit(_ALL).alias("term"), F.lit(0).cast("long").alias("weight"),
        F.array().cast("array<bigint>").alias("questions"))
    found = (index.select("segment", "term", "documents", "counts").join(bounded_broadcast(asking.union(every)), "term")
             .groupBy("segment", "block")
             .applyInArrow(_answered(results, n_documents, n_terms), "question bigint, found bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= results).select(
        F.col("question").alias(question_key), "rank", F.col("found").alias(key), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
