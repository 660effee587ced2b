"""Stored capture history: high-water marks, the recent window, replays and new ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.operators.common import bounded_broadcast, copy_lines, materialize
from fieldledger.schemas import CAPTURE_COLUMNS, HISTORY_COLUMNS, LINE_KEY, RECENT_PERIODS
from fieldledger.session import checkpoint_root


def high_water(history: DataFrame) -> DataFrame:
    """One row: the largest stored period and the largest stored id (NULL when empty)."""
    return history.agg(
        F.max("period").cast("int").alias("max_period"),
        F.max("id").cast("long").alias("max_id"),
    )


def recent_cutoff(history: DataFrame, periods: int = RECENT_PERIODS) -> int | None:
    """Lowest period excluded from the recent window: ``max(period) - periods``.

    The maximum comes back to the Spark driver as one number so that the window filter reaches
    the Parquet scan as a literal and can skip row groups.
    """
    max_period = history.agg(F.max("period")).first()[0]
    return None if max_period is None else int(max_period) - periods


def recent_history(history: DataFrame, periods: int = RECENT_PERIODS) -> DataFrame:
    """Captures of the last ``periods`` census periods: ``period > max(period) - periods``.

    Stored values are kept unchanged; a NULL period drops.
    """
    cutoff = recent_cutoff(history, periods)
    if cutoff is None:
        return history.limit(0)
    return history.filter(F.col("period") > F.lit(cutoff))


def replayed_rows(history: DataFrame) -> DataFrame:
    """Rows appended more than once from one datasheet line, all but the first by id.

    Only line keys are counted over all of history; whole lines are read for the repeated keys alone.
    """
    keyed = history.filter(F.col("batch_id").isNotNull() & F.col("row_no").isNotNull())
    groups = materialize(keyed.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("first_id"))
                         .filter(F.col("_n") > 1).drop("_n"))
    lines = materialize(keyed.select("id", *LINE_KEY, F.struct(*CAPTURE_COLUMNS).alias("_line"))
                        .join(bounded_broadcast(groups), LINE_KEY))
    first = lines.filter("id = first_id").select("first_id", F.col("_line").alias("_first_line"))
    return (lines.filter("id <> first_id").join(first, "first_id")
            .select("id", "batch_id", "row_no", "first_id", F.col("_line").eqNullSafe(F.col("_first_line")).alias("same")))


def number_in_order(df: DataFrame, order_by: list[str], start: int, name: str = "id") -> DataFrame:
    """Number the rows of ``df`` ``start + 1, start + 2, ...`` without gaps in ``order_by`` order.

    The rows are range-partitioned and sorted on the order key, then checkpointed so that the
    partition layout is fixed. Each partition's row count gives its offset; the offsets table
    has one row per partition, so no task ever sees more than its own range of rows, and a
    hot key is split across ranges like any other.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    pinned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, subset=["_before"])
    return (pinned.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.lit(start).cast("long") + F.col("_before") + F.col("_pos") + 1)
            .drop("_part", "_mono", "_pos", "_before"))


def max_id(history: DataFrame) -> int:
    value = history.agg(F.max("id")).first()[0]
    return 0 if value is None else int(value)


def assign_ids(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Give batch lines the ids after the highest stored id, in load order
    (batch_id in code-point order, then row_no). Returns batch_id, row_no, id."""
    lines = batch.select(*LINE_KEY)
    numbered = number_in_order(lines, LINE_KEY, max_id(history))
    return numbered.select("batch_id", "row_no", "id")


def with_batch(history: DataFrame, appended: DataFrame) -> DataFrame:
    """History after an append: stored rows followed by the appended ones, duplicates kept."""
    return history.select(*HISTORY_COLUMNS).unionByName(appended.select(*HISTORY_COLUMNS))


def unloaded_lines(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch lines whose (batch_id, row_no) is not yet stored in history.

    Only stored rows of the batch's own datasheets can match, so history is first reduced
    map-side to those sheets with a size-checked broadcast of the batch's sheet ids.
    """
    sheets = bounded_broadcast(batch.select("batch_id").distinct())
    stored = (history.select(*LINE_KEY).filter(F.col("batch_id").isNotNull() & F.col("row_no").isNotNull())
              .join(sheets, "batch_id", "left_semi"))
    return batch.join(stored, LINE_KEY, "left_anti")


def rows_to_append(entries: DataFrame, history: DataFrame) -> DataFrame:
    """History rows for the copy-1 lines not loaded yet, numbered after the stored ids.

    A rerun after an interrupted append finds its lines stored and returns nothing for them.
    """
    return numbered_rows(copy_lines(entries, 1).select(*LINE_KEY, *CAPTURE_COLUMNS), history)


def numbered_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """History rows for the lines of ``batch`` that are not loaded yet, numbered after the stored ids."""
    fresh = unloaded_lines(batch, history)
    numbered = number_in_order(fresh, LINE_KEY, max_id(history))
    return numbered.select(*HISTORY_COLUMNS)


# Plain-SQL statements of what the history queries return.
_CAPTURE_LIST = ", ".join(CAPTURE_COLUMNS)

RECENT_HISTORY_SQL = """
SELECT * FROM capture_history
WHERE period > (SELECT max(period) FROM capture_history) - 60
"""

HISTORY_HIGH_WATER_SQL = """
SELECT CAST(max(period) AS INTEGER) AS max_period, CAST(max(id) AS BIGINT) AS max_id
FROM capture_history
"""

REPLAYED_ROWS_SQL = f"""
WITH keyed AS (
  SELECT * FROM capture_history WHERE batch_id IS NOT NULL AND row_no IS NOT NULL),
firsts AS (
  SELECT batch_id, row_no, min(id) AS first_id, count(*) AS n FROM keyed GROUP BY ALL)
SELECT k.id, k.batch_id, k.row_no, f.first_id,
       (row({', '.join('k.' + c for c in CAPTURE_COLUMNS)})
        IS NOT DISTINCT FROM row({', '.join('o.' + c for c in CAPTURE_COLUMNS)})) AS same
FROM keyed k
JOIN firsts f USING (batch_id, row_no)
JOIN capture_history o ON o.id = f.first_id
WHERE f.n > 1 AND k.id <> f.first_id
"""

CAPTURE_IDS_SQL = """
SELECT batch_id, row_no,
       CAST(coalesce((SELECT max(id) FROM capture_history), 0)
            + row_number() OVER (ORDER BY batch_id COLLATE "C", row_no) AS BIGINT) AS id
FROM capture_entries WHERE copy = 1
"""

HISTORY_APPEND_SQL = f"""
WITH fresh AS (
  SELECT * FROM capture_entries e
  WHERE copy = 1 AND NOT EXISTS (
    SELECT 1 FROM capture_history h WHERE h.batch_id = e.batch_id AND h.row_no = e.row_no))
SELECT CAST(coalesce((SELECT max(id) FROM capture_history), 0)
            + row_number() OVER (ORDER BY batch_id COLLATE "C", row_no) AS BIGINT) AS id,
       {_CAPTURE_LIST}, batch_id, row_no
FROM fresh
"""
