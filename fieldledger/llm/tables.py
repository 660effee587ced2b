"""Scans of the text tables and paths of tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldledger.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
