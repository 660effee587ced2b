"""Helpers shared by the operators: size-checked broadcasts and line structs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.schemas import CAPTURE_COLUMNS

# Largest side, in rows, that an operator hints for broadcast. Bigger sides are left to the
# planner, which shuffles both inputs (and lets adaptive execution split skewed keys).
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check stops reading after ``max_rows + 1`` rows, so it stays cheap on a big side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def line_struct(columns: Iterable[str] = CAPTURE_COLUMNS, prefix: str = "") -> Column:
    """The capture columns of a row as one struct, for whole-line comparisons."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns])


def copy_lines(entries: DataFrame, copy: int) -> DataFrame:
    """Lines of one typing of the datasheets, keyed by (batch_id, row_no)."""
    return entries.filter(F.col("copy") == copy).drop("copy")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, for an input many
    later steps reuse. A reliable checkpoint survives the loss of an executor and cuts the
    lineage, so later steps never recompute it."""
    from fieldledger.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
