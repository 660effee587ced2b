"""Approximate aggregates stay within their promised error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldledger import jobs
from fieldledger.functions.codes import clean_code
from fieldledger.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_animals_within_five_percent(spark, data_dir):
    h = spark.read.parquet(f"{data_dir}/capture_history.parquet")
    exact = (h.select("yr", clean_code("species").alias("species"), clean_code("tag").alias("tag"))
             .filter("tag IS NOT NULL AND species IS NOT NULL")
             .groupBy("yr", "species").agg(F.count_distinct("tag").alias("exact")))
    got = jobs.distinct_animals_approx(spark, data_dir)
    joined = exact.join(got, [exact.yr.eqNullSafe(got.yr), exact.species == got.species], "full")
    assert joined.filter(F.col("exact").isNull() | F.col("animals").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("animals") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_weight_quartiles_rank_within_bound(spark, data_dir):
    h = spark.read.parquet(f"{data_dir}/capture_history.parquet")
    rows = h.select(clean_code("species").alias("species"), "wgt").filter("wgt IS NOT NULL")
    got = jobs.weight_quantiles_approx(spark, data_dir)
    counts = rows.groupBy("species").agg(F.count("wgt").alias("n_exact"))
    assert got.join(counts, got.species.eqNullSafe(counts.species)).filter("n <> n_exact").count() == 0
    # Every rank a value can take: ties may sit anywhere among their equal values.
    ranked = rows.withColumn("r", F.row_number().over(Window.partitionBy("species").orderBy("wgt")))
    spans = ranked.groupBy("species", "wgt").agg(F.min("r").alias("lo"), F.max("r").alias("hi"))
    for col, q in (("wgt_q1", 0.25), ("wgt_median", 0.5), ("wgt_q3", 0.75)):
        g = got.select("species", "n", F.col(col).alias("v"))
        j = g.join(spans, g.species.eqNullSafe(spans.species) & (g.v == spans.wgt), "left")
        target, slack = F.col("n") * q, F.col("n") * 0.01 + 1
        ok = (F.col("lo") <= target + slack) & (F.col("hi") >= target - slack)
        assert j.filter(~F.coalesce(ok, F.lit(False))).count() == 0, col


def test_forecast_of_known_periods_is_about_as_good_as_the_recent_mean(spark, data_dir):
    found = [tuple(r) for r in jobs.abundance_forecast(spark, data_dir).collect()]
    species = {r.species_code for r in read_table(spark, data_dir, "species_list").filter("is_rodent = 1 AND is_unknown = 0").collect()}
    counts = {}
    for r in read_table(spark, data_dir, "capture_history").select("species", "period", "stake").dropna().collect():
        code = r.species.strip().upper()
        if code in species and r.period > 6 and 10 < r.stake < 78:
            counts.setdefault(r.period, {}).setdefault(code, []).append(1)
    last = max(counts)
    assert {(o, p) for o, _, p, _ in found} == {(o, o + n) for o in (last, last - 12) for n in range(1, 13)}
    assert all(f >= 0 for *_, f in found) and len({x[:3] for x in found}) == len(found)
    recent = [counts[p] for p in sorted(counts) if p <= last - 12][-12:]
    error = usual = 0
    for origin, code, period, forecast in found:
        if origin < last and period in counts:
            true = len(counts[period].get(code, []))
            error += abs(forecast - true)
            usual += abs(sum(len(c.get(code, [])) for c in recent) / len(recent) - true)
    assert error <= 1.1 * usual
