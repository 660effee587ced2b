"""Cutting a table into ranges of about equal numbers of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def with_range(df: DataFrame, order: str, ranges: int, name: str) -> DataFrame:
    """Add column ``name``: the number, from 0, of the range that the row's value of ``order`` lies in.

    The number rises with the value, rows with equal values share one, and only the limits of the
    ranges come to the driver. ``order`` is a number and never NULL.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(order, shares, 10 * ranges)).first()[0] if shares else None
    limits = np.array(found or [])

    @arrow_udf("bigint")
    def number(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, values.to_numpy(zero_copy_only=False)), pa.int64())

    return df.withColumn(name, number(F.col(order)))
