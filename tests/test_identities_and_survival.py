"""Repaired identities, capture intervals and numbers known alive on hand-worked rows."""

from __future__ import annotations

from fieldledger.operators import animals, survival
from fieldledger.plans.capture_ingest import repair_identities
from fieldledger.schemas import CAPTURE_SCHEMA, HISTORY_COLUMNS

_TYPES = "id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAPTURE_SCHEMA) \
    + ", batch_id string, row_no bigint"


def _history(spark, *rows: dict):
    return spark.createDataFrame([tuple(row.get(c) for c in HISTORY_COLUMNS) for row in rows], _TYPES)


def test_repair_writes_every_row_and_changes_only_the_odd_one_out(spark, tmp_path):
    stored = _history(spark, dict(id=1, tag="A1", species="KR"), dict(id=2, tag="a1 ", species="kr"),
                      dict(id=3, tag="A1", species="KO"), dict(id=4, tag="A1"), dict(id=5, species="KO"))
    path = str(tmp_path / "repaired")
    changes = repair_identities(stored, path).collect()
    assert [(r.id, r.tag, r.old_species, r.species, r.old_sex, r.sex) for r in changes] == [
        (3, "A1", "KO", "KR", None, None)]
    repaired = {r.id: r.species for r in spark.read.parquet(path).collect()}
    assert repaired == {1: "KR", 2: "kr", 3: "KR", 4: None, 5: "KO"}


def test_intervals_follow_a_replaced_tag(spark):
    stored = _history(spark, dict(id=1, tag="A1", period=10, plot=2), dict(id=2, tag="A1", period=10),
                      dict(id=3, tag="B2", prevrt="A1", period=13, plot=4), dict(id=4, tag="C3", period=11),
                      dict(id=5, tag="C3", period=11))
    found = sorted(tuple(r) for r in survival.recapture_intervals(stored).collect())
    # Rows 4 and 5 are one capture, stored twice.
    assert found == [
        (2, "A1", 1, 10, 10, 0, None, 2), (3, "A1", 2, 13, 10, 3, 4, None)]


def test_animals_missed_between_captures_count_as_alive(spark):
    stored = _history(spark, dict(id=1, tag="A1", period=10, stake=11, species="KR"),
                      dict(id=2, tag="A1", period=12, stake=11, species="KR"),
                      dict(id=3, tag="B2", period=11, stake=11))
    found = {tuple(r) for r in survival.known_alive(stored).collect()}
    assert found == {(10, "KR", 1, 1), (11, "KR", 1, 0), (12, "KR", 1, 1), (11, None, 1, 1)}


def test_tables_without_captures_give_nothing(spark):
    stored = _history(spark)
    assert not survival.recapture_intervals(stored).count()
    assert not survival.known_alive(stored).count()
    assert not animals.identity_changes(stored).count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repair_leaves_stored_rows_where_they_are(spark):
    stored = _history(spark, *[dict(id=n, tag="A1", species=s) for n, s in enumerate(["KR", "KR", "KO"])])
    fixes = animals.identity_fixes(stored)
    assert [tuple(r) for r in fixes.collect()] == [("A1", "KO", None, "KR", None)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(animals.with_repaired_identities(stored, fixes.localCheckpoint()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_intervals_across_census_years_and_repeated_rows(spark):
    stored = _history(spark, *[dict(id=n, tag="A1", period=p) for n, p in enumerate([40, 1, 13, 14, 14], 1)],
                      dict(id=6, tag="A1", period=14, note4="x"), dict(id=7, tag="A1", period=14, note5="x"))
    found = {(r.id, r.prev_id, r.gap) for r in survival.recapture_intervals(stored).collect()}
    # Row 5 repeats row 4; rows 6 and 7 hold the same text in different columns.
    assert found == {(3, 2, 12), (4, 3, 1), (6, 4, 0), (7, 6, 0), (1, 7, 26)}
    moved = [x for x in _plan(survival.distinct_captures(stored)).splitlines() if "Exchange hashpartitioning" in x]
    assert moved and not any("note5" in x for x in moved)


def test_survival_estimates_with_missing_repeated_and_tied_species(spark):
    seen = [("A1", 10, "DM"), ("A1", 10, "DM"), ("A1", 11, None), ("A1", 12, "pp "), ("A1", 12, "PP"),  # tied: DM
            ("B1", 10, "DM"), ("B1", 12, None), ("C1", 11, "DM"), ("C1", 12, "DM"),
            ("D1", 10, None), (None, 10, "DM"), ("E1", None, "DM"), (" ", 11, "DM")]  # these take no part
    rows = [dict(id=i, tag=tag, period=period, stake=11, species=species) for i, (tag, period, species) in enumerate(seen)]
    found = survival.survival_estimates(_history(spark, *rows)).orderBy("period").collect()
    assert [tuple(r)[:5] for r in found] == [("DM", 10, 2, 0, 0.0), ("DM", 11, 2, 1, 2.0), ("DM", 12, 3, 3, None)]
    assert survival.survival_estimates(_history(spark)).count() == 0
