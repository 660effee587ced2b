"""Stored capture history that grows by appends and changes year by year.

Captures lie in folders of twelve census periods each, written once per load run. A numbered list names
the folders that make up the table; readers follow the newest list. A load adds a folder with its new rows.
Only the census years in which it changes stored captures are written anew, beside the old folders, which
no list names any more. Until a load's list is in place readers see the table as it was, so a load that
stops midway changes nothing and can be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators.common import bounded_broadcast
from fieldledger.plans import warehouse as wh
from fieldledger.schemas import HISTORY_COLUMNS
from fieldledger.sources.sinks import publish, read_small_file, write_small_file

TABLE = "capture_history"
YEAR_PERIODS = 12
_LISTS = "_lists"
_NO_PERIOD = -1_000_000


def census_year() -> Column:
    """Number of the twelve periods that a capture belongs to."""
    return F.coalesce(F.floor(F.col("period") / YEAR_PERIODS), F.lit(_NO_PERIOD)).cast("int")


def _lists(spark: SparkSession, warehouse: str) -> list[str]:
    """Names of the complete lists, the oldest first: a number and the run that wrote it."""
    return sorted(n for n in wh.names(spark, f"{wh.table_path(warehouse, TABLE)}/{_LISTS}") if not n.startswith("."))


def _folders(spark: SparkSession, warehouse: str) -> list[str]:
    lists = _lists(spark, warehouse)
    if not lists:
        return []
    return read_small_file(spark, f"{wh.table_path(warehouse, TABLE)}/{_LISTS}/{lists[-1]}").split()


def exists(spark: SparkSession, warehouse: str) -> bool:
    return bool(_lists(spark, warehouse))


def current_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored captures as of the last complete load."""
    base = wh.table_path(warehouse, TABLE)
    folders = _folders(spark, warehouse)
    if not folders:
        raise ValueError(f"no capture history in {warehouse}")
    return spark.read.option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]).select(*HISTORY_COLUMNS)


def _commit(rows: DataFrame, warehouse: str, run_id: str, replaced: set[str]) -> None:
    """Write ``rows`` as the folders of a run and list them beside the current ones, but for those of
    the ``replaced`` census years."""
    spark, base = rows.sparkSession, wh.table_path(warehouse, TABLE)
    # Folders of a run that isn't listed are left from an attempt that stopped.
    (rows.select(*HISTORY_COLUMNS, census_year().alias("census_year")).hint("rebalance", F.col("census_year"))
     .write.mode("overwrite").partitionBy("census_year").parquet(f"{base}/run={run_id}"))
    kept = [f for f in _folders(spark, warehouse) if f.split("/")[1] not in replaced]
    new = [f"run={run_id}/{n}" for n in wh.names(spark, f"{base}/run={run_id}") if n.startswith("census_year=")]
    aside = f"{base}/{_LISTS}/.{run_id}"
    write_small_file(spark, aside, "\n".join(kept + new) + "\n", overwrite=True)
    publish(spark, aside, f"{base}/{_LISTS}/{len(_lists(spark, warehouse)):08d}-{run_id}")


def create(history: DataFrame, warehouse: str, run_id: str = "first") -> None:
    """Store ``history`` as a new table."""
    if exists(history.sparkSession, warehouse):
        raise ValueError(f"{warehouse} already has a capture history")
    _commit(history, warehouse, run_id, set())


def apply_load(appended: DataFrame, changed: DataFrame, warehouse: str, run_id: str) -> None:
    """Add new rows and put changed ones in the place of the stored rows with their ids.

    ``changed`` holds whole rows whose periods are as stored. Loads follow each other; a run id that is already
    listed is done and changes nothing.
    """
    spark = appended.sparkSession
    if any(name.split("-", 1)[1] == run_id for name in _lists(spark, warehouse)):
        return
    # One row per census year at most.
    years = [r[0] for r in changed.select(census_year()).distinct().collect()]
    rows = appended.select(*HISTORY_COLUMNS)
    if years:
        stored = current_history(spark, warehouse).filter(census_year().isin(years))
        ids = bounded_broadcast(changed.select("id"))
        rows = rows.union(stored.join(ids, "id", "left_anti").select(*HISTORY_COLUMNS)).union(changed.select(*HISTORY_COLUMNS))
    _commit(rows, warehouse, run_id, {f"census_year={y}" for y in years})
