"""Yearly community products: abundance and mass per species and sampling effort on the
control plots, written as tables and exported as headerless CSV files.

The kept captures feed both products; they are computed once (a checkpoint) so the scan,
species join and filters run a single time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from fieldledger.operators import census
from fieldledger.operators.common import materialize
from fieldledger.plans import warehouse as wh
from fieldledger.sources.sinks import write_csv

ABUNDANCE = "community_abundance"
EFFORT = "sampling_effort"


def write_community_products(history: DataFrame, species: DataFrame, warehouse: str,
                             export_dir: str) -> tuple[DataFrame, DataFrame]:
    """Replace the abundance and effort tables and export both as CSV; return them."""
    kept = materialize(census.control_captures(history, species))
    abundance = census.annual_abundance(kept)
    effort = census.sampling_effort(kept)
    wh.replace(abundance, warehouse, ABUNDANCE)
    wh.replace(effort, warehouse, EFFORT)
    spark = history.sparkSession
    write_csv(wh.read(spark, warehouse, ABUNDANCE), os.path.join(export_dir, ABUNDANCE))
    write_csv(wh.read(spark, warehouse, EFFORT), os.path.join(export_dir, EFFORT))
    return wh.read(spark, warehouse, ABUNDANCE), wh.read(spark, warehouse, EFFORT)
