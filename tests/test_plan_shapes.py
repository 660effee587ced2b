"""The physical plans are the ones wanted at scale: filters and column pruning reach the
Parquet scan, no join compares all pairs, and no row-at-a-time Python runs in a query."""

from __future__ import annotations

import pytest

from fieldledger import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_window_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.recent_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(period), GreaterThan(period," in plan


def test_community_summary_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.community_summary(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "capture_history" in line]
    assert schema and all("note4" not in s and "ltag" not in s for s in schema)
    assert "PushedFilters: [IsNotNull(period), IsNotNull(stake), GreaterThan(period,6)" in plan


@pytest.mark.parametrize("name", ["similar_tags", "confusable_tags", "candidate_history", "recaptures",
                                  "identity_conflicts", "species_from_measures", "tag_change_propagation"])
def test_no_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["logger_readings", "weather_ingest", "sensor_hourly", "entry_differences",
                                  "batch_cell_patches", "species_from_measures", "similar_tags"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_history_corrections_do_not_shuffle_history(spark, sf001):
    plan = _plan(jobs.capture_corrections(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_survival_estimates_gather_each_animal_once(spark, sf001):
    plan = _plan(jobs.survival_estimates(spark, sf001))
    # Once to count its rows of a period and species, and once for all that follows from them.
    assert plan.count("Exchange hashpartitioning(animal#") == 2
