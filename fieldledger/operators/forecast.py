"""Forecast of rodent captures, with a trial forecast of periods whose counts are known."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code
from fieldledger.operators.census import standard_census
from fieldledger.operators.common import bounded_broadcast, materialize

HORIZON = 12
# Sampled periods that a species' level is taken from, and years that the seasons are taken from.
LEVEL_PERIODS = 12
SEASON_YEARS = 10


def abundance_forecast(history: DataFrame, species: DataFrame) -> DataFrame:
    """Expected captures of each known rodent species in the twelve periods after the last one and, as a trial,
    after the one twelve periods before it: ``origin``, ``species``, ``period``, ``forecast``.

    A species is expected at its mean of the last twelve sampled periods, times the season: how many rodents the
    same month had in up to ten past years against the other months, drawn halfway towards no difference. Periods
    without any capture weren't sampled and teach nothing. A trial learns only from periods up to its origin.
    """
    known = species.filter("is_rodent = 1 AND is_unknown = 0").select(F.col("species_code").alias("_code")).distinct()
    captures = standard_census(history).withColumn("species", clean_code("species"))
    # One row per period and species; all that follows is this small table.
    counts = materialize(captures.join(bounded_broadcast(known), F.col("species") == F.col("_code"))
                         .groupBy("period", "species").agg(F.count(F.lit(1)).alias("n")))
    last = counts.agg(F.max("period")).first()[0]
    if last is None:
        return counts.select(F.col("period").alias("origin"), "species", "period", F.col("n").cast("double").alias("forecast"))
    return reduce(DataFrame.union, [_forecast_from(counts, origin) for origin in (last, last - HORIZON)])


def _forecast_from(counts: DataFrame, origin: int) -> DataFrame:
    past = counts.filter(F.col("period") <= origin)
    sampled = past.groupBy("period").agg(F.sum("n").alias("total"))
    recent = [r["period"] for r in sampled.orderBy(F.desc("period")).limit(LEVEL_PERIODS).collect()]
    if not recent:
        return counts.limit(0).select(F.col("period").alias("origin"), "species", "period", F.col("n").cast("double").alias("forecast"))
    caught = F.when(F.col("period") >= min(recent), F.col("n")).otherwise(0)
    levels = past.groupBy("species").agg((F.sum(caught) / len(recent)).alias("level"))
    month = F.pmod("period", F.lit(12))
    latest = F.row_number().over(Window.partitionBy(month).orderBy(F.desc("period")))
    months = (sampled.withColumn("_n", latest).filter(F.col("_n") <= SEASON_YEARS)
              .groupBy(month.alias("month")).agg(F.avg("total").alias("total")))
    totals = {r["month"]: r["total"] for r in months.collect()}
    usual = sum(totals.values()) / len(totals)
    ahead = F.array(*[
        F.struct(F.lit(p).cast("int").alias("period"), F.lit((totals.get(p % 12, usual) / usual + 1) / 2).alias("season"))
        for p in range(origin + 1, origin + HORIZON + 1)])
    return levels.select("species", "level", F.inline(ahead)).select(
        F.lit(origin).cast("int").alias("origin"), "species", "period", (F.col("level") * F.col("season")).alias("forecast"))
