"""Species checks from body measures.

Each species' hind-foot length and log body mass are summarised from stored captures (a Gaussian
profile). A capture whose measures are far more likely under another species' profile than under
the recorded one is flagged for review.

Measures are whole millimetres and grams, so captures share few combinations of species and
measures. Each combination is scored once against the profiles of all species; captures are then
looked up among the flagged combinations, without being shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code
from fieldledger.operators.common import bounded_broadcast, materialize

# Flag when the likely species fits at least this many times better than the recorded one.
LIKELIHOOD_RATIO = 100.0
# The spread within all species counts as this many captures of each, so a species with few captures has
# a usable profile too.
SHARED_SPREAD_CAPTURES = 5
_LEAST_VARIANCE = 1e-6


def measured(history: DataFrame) -> DataFrame:
    """Captures with a species and both measures."""
    # NaN counts as larger than infinity.
    known = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("hfl", "wgt")]
    return (history.select("id", clean_code("species").alias("species"), "hfl", "wgt")
            .filter(F.col("species").isNotNull() & known[0] & known[1]))


def species_profiles(history: DataFrame) -> DataFrame:
    """One row: ``profiles``, an array with the share of captures and the mean and variance of both
    features of every species."""
    species = measured(history).groupBy("species").agg(
        F.count("*").alias("n"), F.avg("hfl").alias("foot"), F.var_pop("hfl").alias("foot_var"),
        F.avg(F.log("wgt")).alias("mass"), F.var_pop(F.log("wgt")).alias("mass_var"))
    summary = species.agg(
        F.collect_list(F.struct(*species.columns)).alias("species"), F.sum("n").alias("n"),
        *[(F.sum(F.col("n") * F.col(v)) / F.sum("n")).alias(v) for v in ("foot_var", "mass_var")])

    def variance(one: Column, name: str) -> Column:
        shared = F.lit(SHARED_SPREAD_CAPTURES)
        return F.greatest((one["n"] * one[name] + shared * F.col(name)) / (one["n"] + shared), F.lit(_LEAST_VARIANCE))

    return summary.select(F.transform("species", lambda one: F.struct(
        one["species"].alias("species"), (one["n"] / F.col("n")).alias("share"),
        one["foot"].alias("foot"), variance(one, "foot_var").alias("foot_var"),
        one["mass"].alias("mass"), variance(one, "mass_var").alias("mass_var"))).alias("profiles"))


def score_species(captures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every combination of ``species``, ``hfl`` and ``wgt`` among the captures, with their number ``n``, the
    most likely species, given the measures and how common each species is, and ``log_ratio``: the log of how
    many times better the measures fit that species than the recorded one. It is missing if the recorded
    species has no profile."""
    def fit(one: Column) -> Column:
        return -0.5 * (F.log(one["foot_var"]) + F.log(one["mass_var"])
                       + (F.col("hfl") - one["foot"]) ** 2 / one["foot_var"]
                       + (F.log("wgt") - one["mass"]) ** 2 / one["mass_var"])

    fits = F.transform("profiles", lambda one: F.struct(
        (fit(one) + F.log(one["share"])).alias("score"), one["species"].alias("species"), fit(one).alias("fit")))
    recorded = F.get(F.filter("fits", lambda one: one["species"] == F.col("species")), F.lit(0))
    combinations = measured(captures).groupBy("species", "hfl", "wgt").agg(F.count("*").alias("n"))
    return (combinations.withColumn("profiles", profiles.scalar()).withColumn("fits", fits)
            .select("species", "hfl", "wgt", "n", F.array_max("fits").alias("best"), recorded.alias("recorded"))
            .select("species", "hfl", "wgt", "n", F.col("best.species").alias("likely_species"),
                    (F.col("best.fit") - F.col("recorded.fit")).alias("log_ratio")))


def species_from_measures(history: DataFrame, ratio: float = LIKELIHOOD_RATIO) -> DataFrame:
    """Captures whose measures fit another species at least ``ratio`` times better than the
    recorded one: id, recorded species, hfl, wgt, likely_species, log_ratio."""
    # Stored before the filter, which would otherwise compute all scores again for each condition.
    scores = materialize(score_species(history, species_profiles(history)).drop("n"))
    flagged = scores.filter((F.col("likely_species") != F.col("species")) & (F.col("log_ratio") >= math.log(ratio)))
    return measured(history).join(bounded_broadcast(flagged), ["species", "hfl", "wgt"]).select(
        "id", "species", "hfl", "wgt", "likely_species", "log_ratio")
