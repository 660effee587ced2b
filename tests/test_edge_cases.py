"""Edge cases worked out by hand, on small invented rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from fieldledger.operators import census, checks, corrections, entries, history, matching, weather
from fieldledger.operators import animals

from helpers import (
    CORRECTION_SCHEMA,
    DECISION_SCHEMA,
    SPECIES_SCHEMA,
    entries_df,
    history_df,
    hourly_df,
    logger_df,
)


def _one(df):
    return [tuple(r) for r in df.collect()]


def test_only_seven_field_lines_are_readings(spark):
    lines = logger_df(spark, ["101,2010,1,800,0", "101,2010,44,800,0,2.13,68.25",
                              "101,2010,44,800,0,2.13,68.25,9", " \t101,2010.0,44,900,,2.1,\r", "", "102,2010,44,2400,12.9"])
    got = _one(weather.logger_readings(lines).select("line_no", "yr", "jday", "hhmm", "ppt", "temp_air", "rel_humid"))
    assert sorted(got) == [(2, 2010, 44, 800, 0.0, 2.13, 68.25), (4, 2010, 44, 900, None, 2.1, None)]
    rejects = {r.line_no: r.reason for r in weather.logger_rejects(lines).collect()}
    assert rejects == {1: "fields", 3: "fields"}


def test_prepared_weather_layout(spark):
    lines = logger_df(spark, ["101,2010,44,800,0,2.13,68.25"])
    row = weather.prepare_weather(lines).collect()[0]
    assert (row.year, row.month, row.day, row.hour, row.temp_air, row.rel_humid, row.temp_soil, row.precip_mm) == \
        (2010, 2, 13, 800, 2.13, 68.25, None, 0.0)


def test_impossible_dates_are_rejected(spark):
    lines = logger_df(spark, ["101,2010,366,100,0,1,50", "101,2012,366,100,0,1,50", "101,2010,10,2500,0,1,50",
                              "101,2010,ERR,100,0,1,50"])
    reasons = {r.line_no: r.reason for r in weather.logger_rejects(lines).collect()}
    assert reasons == {1: "date", 3: "date", 4: "number"}


def test_recent_window_cutoff(spark):
    h = history_df(spark, [{"id": 1, "period": 400}, {"id": 2, "period": 340}, {"id": 3, "period": 341},
                           {"id": 4, "period": None}])
    assert sorted(r.id for r in history.recent_history(h).collect()) == [1, 3]


def test_standard_census_bounds(spark):
    rows = [{"id": i, "period": 7, "stake": s} for i, s in enumerate([10, 11, 19, 77, 78, None])]
    rows.append({"id": 9, "period": 6, "stake": 11})
    h = history_df(spark, rows)
    assert sorted(r.stake for r in census.standard_census(h).collect()) == [11, 19, 77]


def test_archive_keeps_years_before_2003(spark):
    h = history_df(spark, [{"id": 1, "yr": 2002}, {"id": 2, "yr": 2003}, {"id": 3, "yr": None}])
    assert [r.Record_ID for r in census.archive_extract(h).collect()] == [1]


def test_changed_tags_null_safe(spark):
    b = checks.new_batch(entries_df(spark, [
        {"row_no": 1, "tag": "111111", "ltag": "222222", "note2": "*"},
        {"row_no": 2, "tag": "111112", "note2": "*"},
        {"row_no": 3, "tag": "111113", "ltag": "222223", "note2": "*", "note3": " * "},
    ]))
    assert [r.row_no for r in checks.changed_tags(b).collect()] == [1]


def test_entry_comparison_nulls_and_extra_lines(spark):
    e = entries_df(spark, [{"copy": 1, "row_no": 1, "tag": None}, {"copy": 2, "row_no": 1, "tag": None},
                           {"copy": 2, "row_no": 2, "tag": "A"}, {"copy": 1, "row_no": 3, "species": "kr"},
                           {"copy": 2, "row_no": 3, "species": "KR"}])
    got = {r.row_no: r.status for r in entries.compare_entries(entries.pair_copies(e)).collect()}
    assert got == {1: "match", 2: "only_second", 3: "mismatch"}
    diffs = entries.entry_differences(entries.pair_copies(e)).collect()
    assert [(d.row_no, d.field, d.first_value, d.second_value) for d in diffs] == [(3, "species", "kr", "KR")]


def _recent_and_batch(spark, hist_rows, batch_rows):
    h = history_df(spark, hist_rows)
    return checks.new_batch(entries_df(spark, batch_rows)), checks.recent_window(h)


def test_recaptures_and_false_new_tags(spark):
    hist = [{"id": i, "period": 100, "tag": "A12345"} for i in (1, 2, 3)]
    batch, recent = _recent_and_batch(spark, hist, [{"row_no": 1, "period": 101, "tag": "a12345 ", "note2": "*"}])
    assert sorted(r.hist_id for r in checks.recaptures(batch, recent).collect()) == [1, 2, 3]
    assert [r.row_no for r in checks.false_new_tags(batch, recent).collect()] == [1]


def test_unseen_tags_window_and_nulls(spark):
    hist = [{"id": 1, "period": 10, "tag": "OLD111"}, {"id": 2, "period": 100, "tag": "NEW222"}]
    batch, recent = _recent_and_batch(spark, hist, [
        {"row_no": 1, "tag": None}, {"row_no": 2, "tag": "OLD111"}, {"row_no": 3, "tag": "NEW222"},
        {"row_no": 4, "tag": ""}])
    assert [r.row_no for r in checks.unseen_tags(batch, recent, "right").collect()] == [2]


def test_identity_conflict_ignores_nulls(spark):
    hist = [{"id": 1, "period": 100, "tag": "T00001", "sex": "M", "species": "KR"}]
    batch, recent = _recent_and_batch(spark, hist, [
        {"row_no": 1, "tag": "T00001", "sex": None, "species": "KR"},
        {"row_no": 2, "tag": "T00001", "sex": "F", "species": "kr"}])
    assert [r.row_no for r in checks.identity_conflicts(batch, recent).collect()] == [2]


def test_similar_and_confusable_examples(spark):
    sus = spark.createDataFrame([("right", "123456"), ("right", "8B0D11")], "ear string, tag string")
    cand = spark.createDataFrame([("right", t) for t in ["123499", "123999", "234561", "B8D011"]],
                                 "ear string, tag string")
    sim = {(r.suspect, r.candidate): r.score for r in matching.similar_tags(sus, cand).collect()}
    assert sim == {("123456", "123499"): 4}
    conf = {(r.suspect, r.candidate) for r in matching.confusable_tags(sus, cand).collect()}
    assert conf == {("8B0D11", "B8D011")}


def test_new_hours_skip_stored_and_take_first_repeat(spark):
    hourly = hourly_df(spark, [(1, 2010, 1, 1, 800, 1.0, 50.0, None, 0.0)])
    lines = logger_df(spark, ["101,2010,1,800,0,9,9", "101,2010,1,900,0,2,60", "101,2010,1,900,0,3,70"])
    rows = weather.new_hours(weather.prepare_weather(lines), hourly).collect()
    assert [(r.hour, r.temp_air) for r in rows] == [(900, 2.0)]


def test_annual_abundance_counts_captures_and_rounds_half_up(spark):
    species = spark.createDataFrame([("DM", "a", "b", "Rodent", 1, 0)], SPECIES_SCHEMA)
    h = history_df(spark, [{"id": i, "yr": 2000, "period": 10, "stake": 11, "plot": 2, "species": "dm", "wgt": w}
                           for i, w in enumerate([20.0, 20.5, None])])
    row = census.annual_abundance(census.control_captures(h, species)).collect()[0]
    assert (row.ab, row.mass) == (3, 20.3)


def test_daily_counts_hour_2400_in_its_day_and_monthly_uses_hours(spark):
    hourly = hourly_df(spark, [(1, 2010, 12, 31, 2400, 5.0, None, None, 1.0),
                               (1, 2010, 12, 30, 100, 10.0, None, None, None),
                               (1, 2010, 12, 31, 100, 20.0, None, None, None),
                               (1, 2010, 12, 31, 200, 20.0, None, None, None)])
    days = {r.day: r.temp_air_avg for r in weather.daily_weather(hourly).collect()}
    assert days == {30: 10.0, 31: 15.0}
    month = weather.monthly_weather(hourly).collect()[0]
    assert month.temp_air_avg == pytest.approx(13.75) and month.temp_soil_avg is None


def test_species_majority(spark):
    h = history_df(spark, [{"id": 1, "tag": "T1", "species": "DM"}, {"id": 2, "tag": "T1", "species": "DM"},
                           {"id": 3, "tag": "T1", "species": "DO"}, {"id": 4, "tag": "T2", "species": "DM"},
                           {"id": 5, "tag": "T2", "species": "DO"}])
    got = {r.tag: (r.species, r.n_votes, r.n_top) for r in animals.resolve_species(h).collect()}
    assert got == {"T1": ("DM", 3, 2), "T2": (None, 2, 1)}


def test_sex_reproductive_evidence_wins(spark):
    h = history_df(spark, [{"id": 1, "tag": "T1", "sex": "M"}, {"id": 2, "tag": "T1", "sex": "M"},
                           {"id": 3, "tag": "T1", "sex": "F", "pregnant": "P"}])
    assert _one(animals.resolve_sex(h)) == [("T1", "F", "reproductive")]


def test_ids_follow_highest_stored_id(spark):
    batch = entries_df(spark, [{"batch_id": "b", "row_no": n} for n in (3, 1, 2)])
    h = history_df(spark, [{"id": 41}])
    got = sorted((r.row_no, r.id) for r in history.assign_ids(batch, h).collect())
    assert got == [(1, 42), (2, 43), (3, 44)]
    empty = h.limit(0)
    assert sorted(r.id for r in history.assign_ids(batch, empty).collect()) == [1, 2, 3]


def test_correction_can_set_null_and_conflicts_are_rejected(spark):
    h = history_df(spark, [{"id": 1, "dy": 1, "mo": 2, "yr": 2000, "period": 5, "plot": 3, "stake": None, "wgt": 20.0},
                           {"id": 2, "dy": 2, "mo": 2, "yr": 2000, "period": 5, "plot": 3, "stake": 11, "wgt": 30.0}])
    base = dict(dy=1, mo=2, yr=2000, period=5, plot=3, stake=None, target=" History ", who="x",
                made_at=datetime.datetime(2027, 1, 1))
    rows = [dict(base, wgt=None, species="DM"),
            dict(base, dy=2, stake=11, wgt=1.0), dict(base, dy=2, stake=11, wgt=2.0)]
    corr = spark.createDataFrame([tuple(r.get(f.name) for f in CORRECTION_SCHEMA) for r in rows], CORRECTION_SCHEMA)
    out = {r.id: (r.wgt, r.species) for r in corrections.apply_corrections(h, corr).collect()}
    assert out == {1: (None, "DM"), 2: (30.0, None)}
    report = {r.reason for r in corrections.correction_report(h, corr).collect()}
    assert report == {"conflicting"}


def test_obscured_tag_repair(spark):
    hist = [{"id": 1, "period": 100, "tag": "123456", "ltag": "654321"}]
    batch, recent = _recent_and_batch(spark, hist, [{"row_no": 1, "tag": "12X456", "ltag": "654321"}])
    repaired, unrepaired = matching.repair_obscured_tags(batch, recent)
    assert _one(repaired) == [("b1", 1, "123456", "654321", "right")]
    assert unrepaired.count() == 0


def test_tag_change_propagation(spark):
    hist = [{"id": 1, "period": 100, "tag": "111111", "ltag": "222222"}]
    h = history_df(spark, hist)
    batch = checks.new_batch(entries_df(spark, [{"row_no": 1, "tag": "333333", "note2": "*", "ltag": "222222"}]))
    out = _one(matching.propagate_tag_changes(h, matching.tag_changes(batch)))
    assert out == [(1, "333333", "222222", "111111", None)]


def test_reconcile_decisions(spark):
    e = entries_df(spark, [{"copy": 1, "row_no": 1, "wgt": 1.0}, {"copy": 2, "row_no": 1, "wgt": 2.0},
                           {"copy": 1, "row_no": 2, "wgt": 1.0}, {"copy": 2, "row_no": 2, "wgt": 2.0},
                           {"copy": 1, "row_no": 3, "wgt": 5.0}, {"copy": 2, "row_no": 3, "wgt": 5.0},
                           {"copy": 1, "row_no": 4, "wgt": 1.0}])
    t = datetime.datetime(2027, 1, 1)
    d = spark.createDataFrame([("b1", 1, " Second ", None, "a", t), ("b1", 2, "first", None, "a", t),
                               ("b1", 2, "first", None, "b", t), ("b1", 4, "second", None, "a", t)], DECISION_SCHEMA)
    pairs = entries.pair_copies(e)
    got = {r.row_no: r.wgt for r in entries.reconcile(pairs, d).collect()}
    assert got == {1: 2.0, 3: 5.0}
    reasons = {r.row_no: r.reason for r in entries.unsettled_lines(pairs, d).collect()}
    assert reasons == {2: "several decisions", 4: "missing choice"}


def test_cell_patches(spark):
    lines = entries_df(spark, [{"row_no": 1, "wgt": 1.0, "stake": 11, "tag": "A"}]).drop("copy")
    t1, t2 = datetime.datetime(2027, 1, 1), datetime.datetime(2027, 1, 2)
    p = spark.createDataFrame([("b1", 1, " WGT", "2.5", "a", t1), ("b1", 1, "wgt", "3.5", "a", t2),
                               ("b1", 1, "stake", "41.0", "a", t1), ("b1", 1, "tag", None, "a", t1),
                               ("b1", 1, "hfl", "abc", "a", t1), ("b1", 1, "nope", "1", "a", t1),
                               ("b1", 9, "wgt", "1", "a", t1)],
                              "batch_id string, row_no bigint, field string, value string, who string, made_at timestamp")
    row = entries.patch_cells(lines, p).collect()[0]
    assert (row.wgt, row.stake, row.tag) == (3.5, 41, None)
    reasons = sorted(r.reason for r in entries.ignored_patches(lines, p).collect())
    assert reasons == ["line not found", "unknown field", "unreadable value"]


def test_sex_strict_rule_needs_reproductive_evidence(spark):
    h = history_df(spark, [{"id": 1, "tag": "T1", "sex": "M"}, {"id": 2, "tag": "T1", "sex": "M"},
                           {"id": 3, "tag": "T1", "sex": "F"}, {"id": 4, "tag": "T2", "sex": "F", "vagina": "B"},
                           {"id": 5, "tag": "T2", "sex": "M", "testes": " S"}])
    got = {r.tag: (r.sex, r.basis) for r in animals.resolve_sex(h, majority=False).collect()}
    assert got == {"T1": (None, "unresolved"), "T2": (None, "conflict")}
    assert {r.tag: r.basis for r in animals.resolve_sex(h).collect()}["T1"] == "majority"


def test_key_violations_on_any_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")], "k int, v string")
    got = {r.k: (r.n_rows, r.n_versions) for r in weather.key_violations(df, ["k"]).collect()}
    assert got == {1: (2, 1), None: (1, 1), 3: (2, 2)}


def test_obscured_tag_decision_overrides_candidates(spark):
    hist = [{"id": 1, "period": 100, "tag": "123456", "ltag": "654321"},
            {"id": 2, "period": 100, "tag": "123457", "ltag": "654321"}]
    batch, recent = _recent_and_batch(spark, hist, [{"row_no": 1, "tag": "12345X", "ltag": "654321"}])
    repaired, unrepaired = matching.repair_obscured_tags(batch, recent)
    assert _one(repaired) == [("b1", 1, "12345X", "654321", None)]
    assert _one(unrepaired) == [("b1", 1, "right", "12345X", 2)]
    decision = spark.createDataFrame([("b1", 1, "Right", "123457")], "batch_id string, row_no bigint, ear string, tag string")
    repaired, unrepaired = matching.repair_obscured_tags(batch, recent, decision)
    assert _one(repaired) == [("b1", 1, "123457", "654321", "right")]
    assert unrepaired.count() == 0


def test_number_text_forms(spark):
    from fieldledger.functions.text import decimal_number, double_text, whole_number

    df = spark.createDataFrame([(40.0,), (20.5,), (1e7,), (1e-4,), (None,)], "v double")
    assert [r[0] for r in df.select(double_text("v")).collect()] == ["40.0", "20.5", "10000000.0", "0.0001", None]
    t = spark.createDataFrame([("2026.0",), ("2026",), ("-3",), ("20.5",), ("ERR",), ("",), ("9999999999",)], "t string")
    assert [r[0] for r in t.select(whole_number("t")).collect()] == [2026, 2026, -3, None, None, None, None]
    d = spark.createDataFrame([(".25",), ("3.",), ("1e3",), ("-0.5",)], "t string")
    assert [r[0] for r in d.select(decimal_number("t")).collect()] == [0.25, 3.0, None, -0.5]


def test_only_battery_lines_set_the_days_of_power_alerts(spark):
    lines = spark.createDataFrame([
        (1, "a", 1, "102,2020,10,2400,12.9"), (1, "a", 2, "102,2020,12,2400,12.1"),
        (2, "b", 1, "101,2020,11,100,0,20.5,40.1"), (3, "c", 1, "102,2020,11,2400,12.4"),
        (1, "a", 3, "101,2020,9,100,0,20.5,40.1"), (1, "a", 4, "101,2020,13,100,0,20.5,40.1")], "station INT, file_name STRING, line_no BIGINT, line STRING")
    got = {(r.station, r.day): r.status for r in weather.station_power_alerts(lines).collect()}
    assert got == {(1, 11): "missing", (1, 12): "low", (3, 12): "missing"}
