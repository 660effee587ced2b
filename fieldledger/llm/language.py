"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams, weighted by TF-IDF and scaled to length one. The
labelled texts of each language are clustered, so that a language written in several styles has
several centroids, and a text gets the language of the centroid it has the largest cosine with.
Texts much further from every centroid than the labelled ones were from theirs are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from fieldledger.llm.tables import documents

UNKNOWN = "und"
# Bound of the labelled sample that the classifier is fitted on.
ROWS_PER_LANGUAGE = 400
MOST_ROWS = 20_000
CENTROIDS = 4
# All but this share of the labelled texts reach a certain cosine with their nearest centroid. Texts
# that don't reach the given part of it are rejected.
FAR_SHARE = 0.001
REJECTED_PART = 0.5
# Clusters with a smaller share of a language's texts are left out; they gather mislabelled texts.
LEAST_CLUSTER = 0.05

_BUCKETS = 1 << 14
_ROUNDS = 12
_NOT_LETTERS = regex.compile(r"\P{L}+")
_LETTER = regex.compile(r"\p{L}")
# The counts of one text as they are kept while fitting: the buckets that occur, and how often.
_COUNTED = np.dtype([("bucket", "<u2"), ("count", "<u4")])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of two to four bytes occurs in the lower-cased letters of the whole
    text, with word borders as spaces; None for a text without letters."""
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not letters:
        return None
    data = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(_BUCKETS, dtype=np.int64)
    grams = data
    for n in (2, 3, 4):
        grams = (grams[:-1] << np.uint32(8)) | data[n - 1:]
        hashed = (grams * np.uint32(2654435761) + np.uint32(n)) * np.uint32(2246822519) >> np.uint32(18)
        counts += np.bincount(hashed, minlength=_BUCKETS)
    return counts


def packed_counts(text: str | None) -> bytes | None:
    """``ngram_counts`` without the zeros; at most 98 kB, however long the text is."""
    counts = ngram_counts(text)
    if counts is None:
        return None
    found = np.flatnonzero(counts)
    out = np.empty(len(found), dtype=_COUNTED)
    out["bucket"], out["count"] = found, counts[found]
    return out.tobytes()


@arrow_udf(T.BinaryType())
def _packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([packed_counts(t.as_py()) for t in texts], pa.binary())


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Clusters of unit vectors by cosine. Starting points are drawn by their distance from those
    drawn before, with a fixed seed."""
    random = np.random.default_rng(len(vectors))
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        distance = np.maximum(1 - (vectors @ vectors[chosen].T).max(axis=1), 1e-9)
        chosen.append(int(random.choice(len(vectors), p=distance / distance.sum())))
    centers = vectors[chosen]
    for _ in range(_ROUNDS):
        member = np.argmax(vectors @ centers.T, axis=1)
        centers = _unit(np.stack([
            vectors[member == i].sum(axis=0) if (member == i).any() else centers[i] for i in range(len(centers))]))
    sizes = np.bincount(np.argmax(vectors @ centers.T, axis=1), minlength=len(centers))
    return centers[(sizes >= LEAST_CLUSTER * len(vectors)) | (sizes == sizes.max())]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of the learned languages; small enough to travel with each task."""

    languages: tuple[str, ...]
    owner: np.ndarray
    centers: np.ndarray
    weights: np.ndarray
    least_cosine: float

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts).astype(np.float32) * self.weights)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine with its nearest centroid, and whether the text is too far from all."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centers @ self.vector(counts)
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[self.owner[best]], score, score < self.least_cosine


def fit(texts: list[bytes | None], languages: list[str], centroids: int = CENTROIDS) -> LanguageModel:
    """Fit the classifier on labelled texts, given as their packed counts; those without letters teach nothing."""
    counted = [(lang, np.frombuffer(t, _COUNTED)) for lang, t in zip(languages, texts) if t is not None]
    if not counted:
        return LanguageModel((), np.empty(0, int), np.empty((0, _BUCKETS)), np.ones(_BUCKETS, np.float32), 0.0)
    seen = np.zeros(_BUCKETS, dtype=np.int64)
    for _, c in counted:
        seen[c["bucket"]] += 1
    weights = np.log((1 + len(counted)) / (1 + seen)).astype(np.float32) + np.float32(1)
    names = tuple(sorted({lang for lang, _ in counted}))
    centers, owner, cosines = [], [], []
    for i, name in enumerate(names):
        taught = [c for lang, c in counted if lang == name]
        own = np.zeros((len(taught), _BUCKETS), dtype=np.float32)
        for row, c in zip(own, taught):
            row[c["bucket"]] = np.log1p(c["count"])
        own = _unit(own * weights)
        found = _centroids(own, centroids)
        centers.append(found)
        owner += [i] * len(found)
        cosines.append((own @ found.T).max(axis=1))
    least = REJECTED_PART * float(np.quantile(np.concatenate(cosines), FAR_SHARE))
    return LanguageModel(names, np.array(owner), np.concatenate(centers), weights, least)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = ROWS_PER_LANGUAGE,
          most_rows: int = MOST_ROWS) -> LanguageModel:
    """Fit the classifier on at most ``per_language`` rows of each language and ``most_rows`` in all.

    The rows are those whose texts have the lowest hashes, which is as good as chance and the same on every
    run. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    # Only hashes are ranked; the texts of the few rows chosen are fetched in a second scan.
    hashed = rows.select("lang", F.xxhash64("text").alias("order"))
    chosen = (hashed.distinct().withColumn("place", place).filter(F.col("place") <= per_language)
              .orderBy("place", "lang").limit(most_rows).select("lang", "order"))
    sample = (rows.withColumn("order", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "order"])
              .groupBy("lang", "order").agg(F.first("text").alias("text"))
              .select("order", "lang", _packed("text").alias("counts")).orderBy("order", "lang").collect())
    return fit([r["counts"] for r in sample], [r["lang"] for r in sample])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each whole text.

    A text that is missing or has no letter gets ``und``, 0 and true. Between centroids at the same
    distance the first language in the alphabet wins.
    """
    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = list(zip(*[model.predict(t) for t in texts.to_pylist()])) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(found, (pa.string(), pa.float64(), pa.bool_()))],
                ["lang_pred", "score", "rejected"])

    return predicted(text)


@arrow_udf(T.BooleanType())
def has_letters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Whether each text has a letter; false for a missing one."""
    for texts in batches:
        yield pa.array([bool(text and _LETTER.search(text)) for text in texts.to_pylist()], pa.bool_())


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text is close enough to one of the learned languages, with their own columns.

    If no language was learned, because no text had a label, all rows whose text has letters stay.
    """
    if not model.languages:
        return docs.filter(has_letters(F.col(text)))
    name = "identified"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, identify(F.col(text), model)).filter(~F.col(name)["rejected"]).drop(name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. Two thirds of the labelled documents, chosen by a checksum
    of their id, may teach; the others are marked as held out so that accuracy can be measured."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
