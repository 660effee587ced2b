"""Removal of boilerplate: lines that turn up on many different sites.

How far a line has spread is the number of distinct sites that carry it, however often each does.
Sites are counted with HyperLogLog sketches, which merge in any order and stay small for a line
that half the web carries. A sketch is an estimate, so lines whose estimate is near the limit are
counted exactly. Of each boilerplate line the copy in the document with the lowest id stays and
all others go, so nothing is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.tables import documents
from fieldledger.operators.common import materialize

# A line of at least so many words on at least so many sites is boilerplate.
LEAST_SITES = 5
LEAST_WORDS = 3
# Scripts without spaces between words: so many of their letters count as enough words.
LEAST_UNSPACED_LETTERS = 6

# The sketches have a standard error of 1.6 %; estimates within 10 % of the limit, and at least one
# site from it, are counted exactly.
_SKETCH_BITS = 12
_MARGIN = 0.1


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the given places, counted from 0."""
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(places, i))
    return F.when(F.size(places) > 0, F.array_join(left, "\n")).otherwise(text)


def _lines(texts: DataFrame, *others: str) -> DataFrame:
    """One row per line of ``text`` that has enough words: its place and the hash of its trimmed text."""
    lines = texts.select(*others, F.posexplode(F.split("text", "\n")).alias("place", "line"))
    enough = rf"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){{{LEAST_WORDS - 1}}}[^\x20\x09-\x0D]"
    scripts = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
    letter = rf"[\p{{L}}&&[{scripts}]]"
    unspaced = rf"{letter}(?:[\P{{L}}[^{scripts}]]*+{letter}){{{LEAST_UNSPACED_LETTERS - 1}}}"
    return lines.filter(F.col("line").rlike(enough) | F.col("line").rlike(unspaced)).select(
        *others, "place", F.xxhash64(F.btrim("line", F.lit(" \t\v\f\r"))).alias("line"))


def boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``least_sites`` sites, each with ``first_key``, the lowest
    key of a document that has it. Documents without a site count as one site of their own."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"))
    lines = _lines(texts, "key", "site")
    margin = max(1.0, _MARGIN * least_sites)
    spread = materialize(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"),
             F.min("key").alias("first_key"))
        .filter(F.col("sites") >= least_sites - margin))
    near = spread.filter(F.col("sites") <= least_sites + margin)
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= least_sites))
    return (spread.filter(F.col("sites") > least_sites + margin)
            .union(near.join(exact, "line", "left_semi"))
            .select("line", "first_key"))


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                       least_sites: int = LEAST_SITES) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of ``text``, and ``removed_lines``.

    A text that has nothing to remove is unchanged to the letter, a missing one stays missing, and one
    that was all boilerplate becomes empty. Rows that repeat the lowest key keep their lines as well.
    """
    known = boilerplate(docs, key, text, site, least_sites)
    # Verdicts belong to texts, not rows: copies share them, and rows need no unique key.
    found = (_lines(docs.select(F.xxhash64(text).alias("hash"), F.col(text).alias("text")), "hash")
             .join(known, "line")
             .groupBy("hash").agg(F.collect_set(F.struct("place", "first_key")).alias("found")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("hash")).join(found, "hash", "left")
    places = F.transform(
        F.filter("found", lambda line: ~line["first_key"].eqNullSafe(F.col("row")[key])), lambda line: line["place"])
    marked = rows.select("row", F.coalesce(places, F.array().cast("array<int>")).alias("places"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    return marked.select(
        *[without_lines(F.col("row")[c], F.col("places")).alias(c) if c == text else F.col("row")[c].alias(c)
          for c in kept],
        F.size("places").cast("long").alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that five or more sources share, and how many it lost."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "removed_lines", "text")
