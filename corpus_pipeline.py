"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

Each stage takes the documents that the one before it kept, as a table with the columns of
``documents``, and returns those that it keeps; the last returns the packed pieces. Stages are
written to the shared folder in between, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm import language, line_dedup, packing, quality, similarity_join
from fieldledger.llm.tables import documents, tokenizer_file
from fieldledger.session import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are good with a probability of at least one half; those without words go."""
    return quality.keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents close enough to one of the corpus's languages, or all if none has a language label; those
    without letters go."""
    return language.keep_identified(docs, language.learn(docs))


def line_cleanup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share. A document that was nothing else goes."""
    cleaned = line_dedup.remove_boilerplate(docs)
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.col("removed_lines") == 0)
    return cleaned.filter(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id."""
    return similarity_join.keep_one_of_each_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining documents as token ids, packed into sequences of 1,024."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("line dedup", line_cleanup),
    ("near duplicates", near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
