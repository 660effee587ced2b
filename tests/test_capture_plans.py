"""The capture ingest runs on small invented batches: every kind of problem is found, the
logs record changes and outcomes, and complete datasheets are appended once."""

from __future__ import annotations

import datetime
import glob
import os

import pytest

from fieldledger.operators import checks
from fieldledger.plans import capture_ingest, history_store

from helpers import CORRECTION_SCHEMA, DECISION_SCHEMA, PATCH_SCHEMA, SPECIES_SCHEMA, entries_df, history_df

T = datetime.datetime(2027, 1, 2)


def _history(spark):
    return history_df(spark, [
        {"id": 10, "period": 100, "tag": "KNOWN1", "ltag": "LEFT01", "species": "KR", "sex": "M"},
        {"id": 11, "period": 100, "tag": "OTHER1", "ltag": "LEFT02", "species": "KO", "sex": "F"},
        {"id": 12, "period": 100, "tag": "123456", "ltag": "654321", "species": "PF", "sex": "F"},
        {"id": 13, "period": 100, "tag": "SOLE01", "species": "DL", "sex": "M"},
    ])


def _entries(spark):
    lines = [
        {"row_no": 1, "period": 101, "tag": "KNOWN1", "note2": "*", "ltag": "LEFT01", "species": "KR", "sex": "M"},
        {"row_no": 2, "period": 101, "tag": "12345X", "ltag": "654321", "species": "PF", "sex": "F"},
        {"row_no": 3, "period": 101, "tag": "123459", "species": "PF", "sex": "F"},
        {"row_no": 4, "period": 101, "tag": "SOLE01", "species": "DL", "sex": "F"},
        {"row_no": 5, "period": 101, "tag": "NEWTAG", "note2": "*", "ltag": "LEFT02", "species": "KO", "sex": "F"},
    ]
    rows = [dict(r, copy=1) for r in lines] + [dict(r, copy=2) for r in lines]
    rows[-1] = dict(rows[-1], sex="M")  # the typings disagree on line 5
    return entries_df(spark, rows)


def test_validation_finds_every_kind_of_problem(spark):
    batch = checks.new_batch(_entries(spark))
    recent = checks.recent_window(_history(spark))
    issues = {(r.row_no, r.error, r.ear): r for r in capture_ingest.validation_issues(batch, recent).collect()}
    assert (1, "known tag marked new", "right") in issues
    assert (2, "obscured tag", "right") in issues
    assert issues[(3, "new tag not marked", "right")].suggestions == ["123456"]
    assert (4, "species or sex conflict", "right") in issues
    assert (5, "changed tag", "right") in issues


def test_error_log_marks_patched_problem_solved(spark):
    patches = spark.createDataFrame([("b1", 4, "sex", "M", "crew_a", T)], PATCH_SCHEMA)
    log = {(r.row_no, r.error): r for r in capture_ingest.error_log(_entries(spark), _history(spark), patches).collect()}
    fixed = log[(4, "species or sex conflict")]
    assert (fixed.solution, fixed.who, fixed.change) == ("y", "crew_a", '{"sex":"M"}')
    assert log[(1, "known tag marked new")].solution == "n"


def test_error_log_has_problems_that_a_patch_brings_in(spark):
    patches = spark.createDataFrame([("b1", 1, "ltag", "LEFTX1", "crew_b", T)], PATCH_SCHEMA)
    log = {(r.row_no, r.error, r.ear): r for r in capture_ingest.error_log(_entries(spark), _history(spark), patches).collect()}
    new = log[(1, "obscured tag", "left")]
    assert (new.solution, new.origin, new.who, new.ltag) == ("n", "fix", "crew_b", "LEFTX1")
    assert log[(1, "known tag marked new", "right")].origin == "typed"


def _ingest(spark, entries, history, decisions=(), patches=(), corrections=()):
    species = spark.createDataFrame([(c, None, None, None, 1, 0) for c in ("KR", "PF", "DL", "ko ")], SPECIES_SCHEMA)
    return capture_ingest.ingest(
        entries, spark.createDataFrame(list(decisions), DECISION_SCHEMA), spark.createDataFrame(list(patches), PATCH_SCHEMA),
        spark.createDataFrame(list(corrections), CORRECTION_SCHEMA), history, species)


def _correction(**values):
    return tuple({"made_at": T, "who": "crew_c", **values}.get(f.name) for f in CORRECTION_SCHEMA)


FIRST = ("b1", 5, " First", None, "crew_a", T)


def test_sheet_with_an_undecided_line_waits_as_a_whole(spark):
    other = entries_df(spark, [{"batch_id": "b2", "copy": c, "row_no": 1, "period": 101, "species": "ZZ"} for c in (1, 2)])
    entries, history = _entries(spark).union(other), _history(spark)
    result = _ingest(spark, entries, history)
    assert [(r.batch_id, r.row_no, r.id) for r in result.appended.collect()] == [("b2", 1, 14)]
    assert [(r.row_no, r.reason) for r in result.unsettled.collect()] == [(5, "no decision")]
    assert [(r.error, r.detail) for r in result.issues.collect()] == [("unlisted species", "ZZ")]
    decided = _ingest(spark, entries, result.history, [FIRST])
    appended = {r.row_no: r for r in decided.appended.collect()}
    assert sorted(appended) == [1, 2, 3, 4, 5] and sorted(r.id for r in appended.values()) == [15, 16, 17, 18, 19]
    assert appended[2].tag == "123456"  # the unreadable tag is known from history
    assert _ingest(spark, entries, decided.history, [FIRST]).appended.count() == 0


def test_logs_follow_the_appended_lines_and_stored_captures(spark):
    fix = _correction(target="history", period=100, species="DL", sex="F", tag="SOLE01")
    history = _history(spark).filter("id = 13 OR id = 11")
    result = _ingest(spark, _entries(spark), history, [FIRST], [("b1", 3, "note2", "*", "crew_b", T)],
                     [_correction(target="batch", period=101, species="PF")])
    assert result.changes.filter("step = 'correction'").count() > 0
    changes = {(r.step, r.location, r.row_no, r.field): r for r in result.changes.collect()}
    assert changes[("decision", "newdata", 5, "choice")].new_value == "first"
    assert changes[("patch", "newdata", 3, "note2")][6:9] == (None, "*", "crew_b")
    # Only one stored capture has this key, so its correction counts, and the conflict of line 4 is gone.
    single = _ingest(spark, _entries(spark), history.filter("id = 13"), [FIRST], corrections=[fix])
    changed = {(r.id, r.field): (r.old_value, r.new_value) for r in single.changes.filter("location = 'database'").collect()}
    assert changed == {(13, "sex"): ("M", "F")}
    outcome = {(r.row_no, r.error): r for r in single.log.collect()}[(4, "species or sex conflict")]
    assert (outcome.solution, outcome.location, outcome.who) == ("y", "database", None)


def _files(store):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store}/capture_history/run=*/*/*.parquet")}


def test_stored_history_changes_only_where_it_must(spark, tmp_path):
    store = str(tmp_path / "wh")
    rows = [{"id": n, "period": p, "mo": 1, "species": "KR", "tag": f"A{n}"} for n, p in enumerate((None, 5, 30, 100, 101), 1)]
    history_store.create(history_df(spark, rows), store)
    first = _files(store)
    same = [{"copy": c, "row_no": 1, "period": 102, "species": "KR"} for c in (1, 2)]
    result = _ingest(spark, entries_df(spark, same), history_store.current_history(spark, store))
    capture_ingest.write_ingest(result, store, "run-1")
    capture_ingest.write_ingest(result, store, "run-1")  # a run that is done stays as it is
    second = _files(store)
    assert history_store.current_history(spark, store).count() == 6
    assert first.items() <= second.items() and len(second) == len(first) + 1

    fix = _correction(target="history", period=30, mo=1, species="PF")
    corrected = _ingest(spark, entries_df(spark, same), history_store.current_history(spark, store), corrections=[fix])
    assert corrected.appended.count() == 0
    capture_ingest.write_ingest(corrected, store, "run-2")
    new = set(_files(store)) - set(second)
    assert {p.split("/")[-2] for p in new} == {"census_year=2"}
    stored = {r.id: r.species for r in history_store.current_history(spark, store).collect()}
    assert stored == {1: "KR", 2: "KR", 3: "PF", 4: "KR", 5: "KR", 6: "KR"}
    assert spark.read.parquet(f"{store}/capture_changes").filter("run_id = 'run-2'").count() > 0


def test_load_that_stops_changes_nothing(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "wh")
    history_store.create(history_df(spark, [{"id": 1, "period": 5}]), store)
    new, none = history_df(spark, [{"id": 2, "period": 6}]), history_df(spark, [])

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(history_store, "publish", stop)
        history_store.apply_load(new, none, store, "run-1")
    assert history_store.current_history(spark, store).count() == 1
    history_store.apply_load(new, none, store, "run-1")
    assert history_store.current_history(spark, store).count() == 2


def test_complete_sheets_are_loaded_once(spark, tmp_path):
    path = str(tmp_path / "history")
    _history(spark).write.parquet(path)
    species = spark.createDataFrame([(" kr", None, None, None, 1, 0)], SPECIES_SCHEMA)
    decisions = spark.createDataFrame([FIRST], DECISION_SCHEMA)
    waiting = capture_ingest.load_sheets(_entries(spark), decisions.limit(0), species, path)
    assert waiting.added == 0 and waiting.held.count() == 1
    loaded = capture_ingest.load_sheets(_entries(spark), decisions, species, path)
    assert loaded.added == 5 and {tuple(r) for r in loaded.unlisted.collect()} == {("PF", 2), ("DL", 1), ("KO", 1)}
    assert capture_ingest.load_sheets(_entries(spark), decisions, species, path).added == 0


def test_review_lists_only_undecided_lines(spark):
    only_second = entries_df(spark, [{"copy": 2, "row_no": 9, "period": 101, "plot": 3}])
    entries = _entries(spark).union(only_second)
    decided = capture_ingest.review(entries, _history(spark), spark.createDataFrame([FIRST], DECISION_SCHEMA))
    typing = [r for r in decided.collect() if "typing" in r.error]
    assert [(r.row_no, r.plot, r.detail) for r in typing] == [(9, 3, "no decision; only_second")]
