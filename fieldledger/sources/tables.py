"""Scans of the stored field tables.

Every table is a Parquet dataset named after the table inside one data folder. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan of whatever the caller uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "species_list", "capture_history", "capture_entries", "entry_decisions", "corrections",
    "cell_patches", "logger_lines", "weather_hourly", "sensor_samples",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str,
                    lower: int, upper: int, partitions: int, **options) -> DataFrame:
    """Scan a database table in parallel ranges of a numeric column (e.g. ``id``)."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=options)
