"""Species profiles from body measures. Captures in small tables are made up for the tests."""

from __future__ import annotations

import math
import statistics

import pytest
from helpers import history_df
from pyspark.sql import functions as F

from fieldledger.operators import measures
from fieldledger.sources.tables import read_table

ROWS = [("DM", 36, 44), ("DM", 35, 41), ("DM", 37, 47), ("DM", 36, 45), ("DM", 21, 8), ("PP", 21, 16), ("PP", 22, 17),
        ("PP", 21, 15), ("PP", 36, 43), ("OT", 20, 24), ("XX", 36, 44), ("DM", None, 40), ("PP", 21, None), (None, 21, 16),
        ("DM", math.nan, 40), ("PP", 21, math.inf)]


def captures(spark, rows):
    return history_df(spark, [{"id": n, "species": s, "hfl": h and float(h), "wgt": w and float(w)}
                              for n, (s, h, w) in enumerate(rows)])


def scored(rows):
    """Likely species and log ratio of every combination of species and measures, worked out one by one."""
    known = {n: (s, float(h), math.log(w)) for n, (s, h, w) in enumerate(rows)
             if s and h and w and math.isfinite(h + w)}
    groups = {s: [[row[i] for row in known.values() if row[0] == s] for i in (1, 2)] for s, _, _ in known.values()}
    shared = [sum(len(g[i]) * statistics.pvariance(g[i]) for g in groups.values()) / len(known) for i in (0, 1)]
    extra = measures.SHARED_SPREAD_CAPTURES

    def fit(species, values):
        total = 0.0
        for value, seen, spread in zip(values, groups[species], shared):
            variance = (len(seen) * statistics.pvariance(seen) + extra * spread) / (len(seen) + extra)
            total -= (math.log(variance) + (value - statistics.fmean(seen)) ** 2 / variance) / 2
        return total

    out = {}
    for n, (species, *values) in known.items():
        best = max(groups, key=lambda s: (fit(s, values) + math.log(len(groups[s][0]) / len(known)), s))
        out[(species, *rows[n][1:])] = (best, fit(best, values) - fit(species, values))
    return out


def test_scores_equal_a_calculation_by_hand(spark):
    history = captures(spark, ROWS)
    found = measures.score_species(history, measures.species_profiles(history)).collect()
    expected = scored(ROWS)
    assert {(r["species"], r["hfl"], r["wgt"]): r["likely_species"] for r in found} == {
        row: best for row, (best, _) in expected.items()}
    for row in found:
        assert row["log_ratio"] == pytest.approx(expected[(row["species"], row["hfl"], row["wgt"])][1], abs=1e-9)


def test_a_rare_species_is_flagged_for_its_measures_only(spark):
    common = [("DM", 35 + n % 3, 42 + n % 5) for n in range(3000)]
    rows = [*common, ("OT", 36, 44), *[("PP", 21 + n % 2, 15 + n % 3) for n in range(20)], ("PP", 36, 44)]
    found = measures.species_from_measures(captures(spark, rows)).collect()
    assert [(r["id"], r["species"], r["likely_species"]) for r in found] == [(len(rows) - 1, "PP", "DM")]


def test_tables_without_measures(spark):
    assert measures.species_from_measures(captures(spark, ROWS).limit(0)).count() == 0
    assert measures.species_from_measures(captures(spark, [("DM", None, None), (None, 1, 1)])).count() == 0
    unknown = measures.score_species(captures(spark, [("ZZ", 36, 44)]), measures.species_profiles(captures(spark, ROWS)))
    assert [(r["likely_species"], r["log_ratio"]) for r in unknown.collect()] == [("DM", None)]


def test_species_of_held_out_captures(spark, sf001):
    history = read_table(spark, sf001, "capture_history")
    held_out = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    found = measures.score_species(history.filter(held_out), measures.species_profiles(history.filter(~held_out)))
    right = found.agg(F.sum(F.when(F.col("species") == F.col("likely_species"), F.col("n"))) / F.sum("n")).first()[0]
    assert right > 0.65


def test_captures_are_not_shuffled(spark, sf001):
    found = measures.species_from_measures(read_table(spark, sf001, "capture_history"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
