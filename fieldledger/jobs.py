"""One job per named query: each takes a session and the folder holding the stored tables
and returns the query's result as a DataFrame (nothing is collected).

Jobs with side effects (appends, table refreshes, exports) have their full form in
``fieldledger.plans``; the functions here return the rows those plans would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.operators import animals
from fieldledger.operators import census as census_ops
from fieldledger.operators import checks
from fieldledger.operators import corrections as correction_ops
from fieldledger.operators import entries as entry_ops
from fieldledger.operators import history as history_ops
from fieldledger.operators import forecast, matching, measures, sensors, survival
from fieldledger.operators.common import materialize
from fieldledger.plans import capture_ingest as capture_plans
from fieldledger.operators import weather
from fieldledger.session import scratch_path
from fieldledger.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---- stored history -------------------------------------------------------------------

def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures of the last 60 census periods, the window every tag check compares against."""
    return history_ops.recent_history(_t(spark, data_dir, "capture_history"))


def history_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest stored period and id, used to cut recent history and number new rows."""
    return history_ops.high_water(_t(spark, data_dir, "capture_history"))


def replayed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures appended more than once from one datasheet line."""
    return history_ops.replayed_rows(_t(spark, data_dir, "capture_history"))


def capture_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next record ids for the lines of the new batch, gap-free in load order."""
    entries = _t(spark, data_dir, "capture_entries")
    batch = entries.filter("copy = 1")
    return history_ops.assign_ids(batch, _t(spark, data_dir, "capture_history"))


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a checked batch adds to history, skipping lines already loaded."""
    return history_ops.rows_to_append(_t(spark, data_dir, "capture_entries"),
                                      _t(spark, data_dir, "capture_history"))


# ---- census products ------------------------------------------------------------------

def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_ops.control_captures(_t(spark, data_dir, "capture_history"),
                                       _t(spark, data_dir, "species_list"))


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly captures and mean mass per known rodent species on the control plots."""
    return census_ops.annual_abundance(_kept(spark, data_dir))


def sampled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census periods of each year that yielded a kept capture."""
    return census_ops.sampled_periods(_kept(spark, data_dir))


def sampling_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sampled census periods per year, to scale abundance by effort."""
    return census_ops.sampling_effort(_kept(spark, data_dir))


def census_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rodent captures of the standard census, as stored."""
    return census_ops.census_extract(_t(spark, data_dir, "capture_history"),
                                     _t(spark, data_dir, "species_list"))


def unlisted_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species codes of history that the species list lacks."""
    return census_ops.unlisted_species(_t(spark, data_dir, "capture_history"),
                                       _t(spark, data_dir, "species_list"))


def archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the public archive: captures before 2003 with Record_ID."""
    return census_ops.archive_extract(_t(spark, data_dir, "capture_history"))


def plot_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rodent captures per plot, census period and species."""
    return census_ops.plot_abundance(_t(spark, data_dir, "capture_history"), _t(spark, data_dir, "species_list"))


def census_weather(spark: SparkSession, data_dir: str, months_before: int = 3) -> DataFrame:
    """Monthly rodent captures per species beside the month's weather and the rain before it."""
    return census_ops.census_weather(_t(spark, data_dir, "capture_history"), _t(spark, data_dir, "species_list"),
                                     _t(spark, data_dir, "weather_hourly"), months_before)


# ---- tag checks -----------------------------------------------------------------------

def _batch_recent(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (checks.new_batch(_t(spark, data_dir, "capture_entries")),
            checks.recent_window(_t(spark, data_dir, "capture_history")))


def recaptures(spark: SparkSession, data_dir: str) -> DataFrame:
    """New captures whose right tag was seen in recent history, once per earlier capture."""
    return checks.recaptures(*_batch_recent(spark, data_dir))


def false_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New captures whose starred right tag recent history already knows."""
    return checks.false_new_tags(*_batch_recent(spark, data_dir))


def unseen_right_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New captures whose right tag is absent from recent right tags."""
    return checks.unseen_tags(*_batch_recent(spark, data_dir), ear="right")


def unseen_left_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """New captures whose left tag is absent from recent left tags."""
    return checks.unseen_tags(*_batch_recent(spark, data_dir), ear="left")


def unmarked_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen tags of either ear that lack the new-tag asterisk."""
    return checks.unmarked_new_tags(*_batch_recent(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recaptures that disagree with history on species or sex."""
    return checks.identity_conflicts(*_batch_recent(spark, data_dir))


def changed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-tagged new captures with one ear newly tagged."""
    return checks.changed_tags(checks.new_batch(_t(spark, data_dir, "capture_entries")))


def obscured_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-tagged new captures with an unreadable tag character, by ear."""
    return checks.obscured_tags(checks.new_batch(_t(spark, data_dir, "capture_entries")))


def known_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags of each ear in recent history."""
    return checks.known_tags(checks.recent_window(_t(spark, data_dir, "capture_history")))


def tag_search(spark: SparkSession, data_dir: str, fragment: str = "7K") -> DataFrame:
    """Recent captures whose right or left tag contains a typed fragment."""
    recent = history_ops.recent_history(_t(spark, data_dir, "capture_history"))
    return checks.search_tags(recent, fragment)


# ---- double entry ---------------------------------------------------------------------

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_ops.pair_copies(_t(spark, data_dir, "capture_entries"))


def entry_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the two typings of each datasheet line agree, differ or exist once."""
    return entry_ops.compare_entries(_pairs(spark, data_dir))


def entry_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field on which the two typings of a line disagree, with both values."""
    return entry_ops.entry_differences(_pairs(spark, data_dir))


def entry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged batch: agreed lines plus lines settled by one reviewer decision."""
    return entry_ops.reconcile(_pairs(spark, data_dir), _t(spark, data_dir, "entry_decisions"))


def batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per datasheet, whether every line is agreed or decided."""
    return entry_ops.batch_readiness(_pairs(spark, data_dir), _t(spark, data_dir, "entry_decisions"))


def repeated_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines typed twice within one typing of a sheet."""
    return entry_ops.repeated_lines(_t(spark, data_dir, "capture_entries"))


def capture_code_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with blank codes made NULL and case and stray spaces removed."""
    return entry_ops.clean_entry_codes(_t(spark, data_dir, "capture_entries"))


def batch_cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-1 lines after the reviewers' single-cell fixes."""
    lines = _t(spark, data_dir, "capture_entries").filter("copy = 1").drop("copy")
    return entry_ops.patch_cells(lines, _t(spark, data_dir, "cell_patches"))


def capture_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history after the reviewed corrections."""
    return correction_ops.apply_corrections(_t(spark, data_dir, "capture_history"),
                                            _t(spark, data_dir, "corrections"))


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that reviewed corrections change, with old and new value, who and when."""
    return correction_ops.correction_log(_t(spark, data_dir, "capture_history"),
                                         _t(spark, data_dir, "capture_entries"), _t(spark, data_dir, "corrections"))


# ---- weather loggers ------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "logger_lines")


def _prepared_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's valid readings, parsed once: a load reuses them for its touched months,
    its new hours and its rollups. They grow with the load, not with stored history."""
    return materialize(weather.prepare_weather(_lines(spark, data_dir)))


def logger_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed seven-field readings of the logger download lines."""
    return weather.logger_readings(_lines(spark, data_dir))


def logger_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logger lines quarantined with the reason they cannot be used."""
    return weather.logger_rejects(_lines(spark, data_dir))


def battery_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily battery voltage per station."""
    return weather.battery_readings(_lines(spark, data_dir))


def prepared_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings in the hourly weather layout."""
    return weather.prepare_weather(_lines(spark, data_dir))


def logger_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each valid reading from the logger clock."""
    return weather.logger_timestamps(_lines(spark, data_dir))


def new_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station hour is not stored yet (all repeats kept)."""
    return weather.new_hour_readings(_prepared_load(spark, data_dir),
                                     _t(spark, data_dir, "weather_hourly"))


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours a logger load appends to the hourly table: one per unseen station hour."""
    return weather.new_hours(_prepared_load(spark, data_dir),
                             _t(spark, data_dir, "weather_hourly"))


def weather_hour_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours reported more than once, and whether the repeats disagree."""
    return weather.hour_conflicts(_prepared_load(spark, data_dir),
                                  _t(spark, data_dir, "weather_hourly"))


def weather_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries of the station months a load touches, after the load."""
    return weather.refreshed_daily(_prepared_load(spark, data_dir),
                                   _t(spark, data_dir, "weather_hourly"))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summaries of the stored hourly weather."""
    return weather.daily_weather(_t(spark, data_dir, "weather_hourly"))


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summaries of the stored hourly weather, from hourly rows."""
    return weather.monthly_weather(_t(spark, data_dir, "weather_hourly"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly keys stored twice or incomplete."""
    return weather.key_violations(_t(spark, data_dir, "weather_hourly"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days with fewer than 24 stored hours."""
    return weather.missing_hours(_t(spark, data_dir, "weather_hourly"))


def station_power_alerts(spark: SparkSession, data_dir: str, min_volts: float = 12.4) -> DataFrame:
    """Station days with a low battery or without a battery record."""
    return weather.station_power_alerts(_lines(spark, data_dir), min_volts)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from the hourly table, from logger files or else from the sensor feed."""
    return weather.weather_gap_fill(weather.prepare_weather(_lines(spark, data_dir)), sensor_hourly(spark, data_dir),
                                    _t(spark, data_dir, "weather_hourly"))


# ---- sensors --------------------------------------------------------------------------

def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "sensor_samples")


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sensor pulses and millivolts in millimetres, °C and percent."""
    return sensors.calibrate(_samples(spark, data_dir))


def humidity_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated humidity with readings just above saturation capped at 100."""
    return sensors.humidity_capped(_samples(spark, data_dir))


def sensor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor scans without repeated uploads, keeping the first arrival."""
    return sensors.dedup_samples(_samples(spark, data_dir))


def late_samples(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200) -> DataFrame:
    """Sensor scans that arrived later than the allowed lateness."""
    return sensors.late_samples(_samples(spark, data_dir), lateness_seconds)


def sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated hourly station records from the five-minute scans."""
    return sensors.hourly_from_samples(_samples(spark, data_dir))


# ---- animals --------------------------------------------------------------------------

def species_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged animal's species by majority vote of its captures."""
    return animals.resolve_species(_t(spark, data_dir, "capture_history"))


def sex_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged animal's sex, from reproductive evidence first, else majority."""
    return animals.resolve_sex(_t(spark, data_dir, "capture_history"))


def distinct_animals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tagged animals per year and species."""
    return animals.distinct_animals_approx(_t(spark, data_dir, "capture_history"))


def weight_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weight quartiles per species over all stored captures."""
    return animals.weight_quantiles_approx(_t(spark, data_dir, "capture_history"))


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tags that belonged to one animal."""
    return animals.tag_lineage(_t(spark, data_dir, "capture_history"))


def recapture_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods and plots between successive captures of each tagged animal."""
    return survival.recapture_intervals(_t(spark, data_dir, "capture_history"))


def known_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Animals of each species known to be alive in each census period, and those caught."""
    return survival.known_alive(_t(spark, data_dir, "capture_history"))


def identity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures given their animal's settled species and sex; the repaired history is written as a new table."""
    return capture_plans.repair_identities(_t(spark, data_dir, "capture_history"),
                                           scratch_path(spark, "repaired-history"))


# ---- tag suggestions and repairs ------------------------------------------------------

def _suspects(spark: SparkSession, data_dir: str):
    batch, recent = _batch_recent(spark, data_dir)
    suspects, candidates = matching.suspects_and_candidates(batch, recent)
    return suspects, candidates, recent


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known tags that an unseen tag may be a mistyping of."""
    suspects, candidates, _ = _suspects(spark, data_dir)
    return matching.similar_tags(suspects, candidates)


def confusable_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known tags that an unseen tag may be misread from (B/8, D/0)."""
    suspects, candidates, _ = _suspects(spark, data_dir)
    return matching.confusable_tags(suspects, candidates)


def candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent captures of every suggested replacement tag."""
    suspects, candidates, recent = _suspects(spark, data_dir)
    return matching.candidate_history(matching.suggestion_pairs(suspects, candidates), recent)


def obscured_tag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed values of unreadable tags, looked up through the readable ear."""
    return matching.obscured_tag_candidates(*_batch_recent(spark, data_dir))


def obscured_tag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch tags after replacing unreadable tags that history explains uniquely."""
    repaired, _ = matching.repair_obscured_tags(*_batch_recent(spark, data_dir))
    return repaired


def tag_change_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows rewritten by ear tags replaced in the new batch."""
    batch = checks.new_batch(_t(spark, data_dir, "capture_entries"))
    return matching.propagate_tag_changes(_t(spark, data_dir, "capture_history"),
                                          matching.tag_changes(batch))


# ---- capture ingest -------------------------------------------------------------------

def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the new batch in one issues table, with suggested tags."""
    batch, recent = _batch_recent(spark, data_dir)
    return capture_plans.validation_issues(materialize(batch), recent)


def capture_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ingest run: typing differences and validation problems for a person to decide."""
    return capture_plans.review(_t(spark, data_dir, "capture_entries"), _t(spark, data_dir, "capture_history"),
                                _t(spark, data_dir, "entry_decisions"))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation problem with its outcome after the reviewers' cell patches."""
    return capture_plans.error_log(_t(spark, data_dir, "capture_entries"), _t(spark, data_dir, "capture_history"),
                                   _t(spark, data_dir, "cell_patches"))


def _ingested(spark: SparkSession, data_dir: str) -> capture_plans.CaptureIngestResult:
    names = ("capture_entries", "entry_decisions", "cell_patches", "corrections", "capture_history", "species_list")
    return capture_plans.ingest(*[_t(spark, data_dir, name) for name in names])


def capture_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second ingest run: the checked, corrected, numbered rows appended to history."""
    return _ingested(spark, data_dir).appended


def ingest_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the capture ingest changes in new lines and stored captures: by which step, who and when."""
    return _ingested(spark, data_dir).changes


def sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that complete datasheets add to history; sheets with an undecided line wait as a whole."""
    return capture_plans.ready_rows(*[_t(spark, data_dir, name) for name in (
        "capture_entries", "entry_decisions", "capture_history")])


def species_from_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose hind foot and mass fit another species far better than the recorded one."""
    return measures.species_from_measures(_t(spark, data_dir, "capture_history"))


# ---- review reports -------------------------------------------------------------------

def unsettled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasheet lines the merge holds back, with the reason (no decision, several
    decisions, missing choice)."""
    return entry_ops.unsettled_lines(_pairs(spark, data_dir), _t(spark, data_dir, "entry_decisions"))


def ignored_cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell patches that change nothing, with the reason (unknown field, unreadable value,
    line not found)."""
    lines = _t(spark, data_dir, "capture_entries").filter("copy = 1").drop("copy")
    return entry_ops.ignored_patches(lines, _t(spark, data_dir, "cell_patches"))


def correction_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """History corrections that change nothing: conflicting ones and those matching no row."""
    return correction_ops.correction_report(_t(spark, data_dir, "capture_history"),
                                            _t(spark, data_dir, "corrections"))


def unrepaired_obscured_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable tags left as they are, with the number of fitting candidates."""
    _, unrepaired = matching.repair_obscured_tags(*_batch_recent(spark, data_dir))
    return unrepaired


def tag_change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unchanged ear tags that new captures pair with two or more different new tags."""
    batch = checks.new_batch(_t(spark, data_dir, "capture_entries"))
    return matching.conflicting_anchors(matching.tag_changes(batch))


# ---- animals and sensors over time ----------------------------------------------------

def trap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures that cannot all be true: two animals in one trap on one date, or one animal in two traps."""
    return checks.trap_conflicts(_t(spark, data_dir, "capture_history"), _t(spark, data_dir, "capture_entries"))


def tag_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag cohort, the share of recaptured animals that lost or replaced a tag within twelve periods."""
    return survival.tag_loss(_t(spark, data_dir, "capture_history"))


def survival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each species' estimated population and survival from period to period, animals missed included."""
    return survival.survival_estimates(_t(spark, data_dir, "capture_history"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged hours of each station and month beside the same hours recomputed from raw sensor scans."""
    return weather.sensor_drift(weather.prepare_weather(_t(spark, data_dir, "logger_lines")),
                                sensors.hourly_from_samples(_t(spark, data_dir, "sensor_samples")))


def abundance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected captures of each rodent species in the next twelve periods, with a trial forecast of the last twelve."""
    return forecast.abundance_forecast(_t(spark, data_dir, "capture_history"), _t(spark, data_dir, "species_list"))
