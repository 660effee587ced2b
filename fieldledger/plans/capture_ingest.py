"""The capture ingest job, in two runs with a person's review between them.

First run (review): compare the two typings of the new datasheets and list every
validation problem of the new lines with suggested tags.

Second run (ingest): merge the typings with the reviewer's decisions, apply cell patches
and reviewed corrections, repair unreadable tags that history explains uniquely, validate
again, log every change and every problem with its outcome, number the lines after the highest
stored id and append them; replaced ear tags are written into the animals' history. A datasheet
with a line that is neither agreed nor decided waits as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code, clean_codes
from fieldledger.operators import animals, checks, corrections, entries, history, matching
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.plans import history_store
from fieldledger.plans import warehouse as wh
from fieldledger.schemas import CAPTURE_COLUMNS, HISTORY_COLUMNS, LINE_KEY

ISSUE_COLUMNS = ["batch_id", "row_no", "error", "ear", "period", "plot", "stake", "species", "sex",
                 "tag", "note2", "ltag", "note3", "suggestions", "detail"]

# Fields a person changes to solve each kind of problem.
FIELDS_FOR_ERROR = {
    "obscured tag": ["tag", "ltag"],
    "known tag marked new": ["tag", "note2"],
    "new tag not marked": ["tag", "note2", "ltag", "note3"],
    "changed tag": ["tag", "note2", "ltag", "note3"],
    "species or sex conflict": ["species", "sex"],
    "unlisted species": ["species"],
}

CHANGE_COLUMNS = ["location", "id", "batch_id", "row_no", "step", "field", "old_value", "new_value", "who", "made_at"]
_TAG_FIELDS = ["tag", "ltag", "prevrt", "prevlet"]


def _issue(df: DataFrame, error: str, ear: Column, suggestions: Column | None = None,
           detail: Column | None = None) -> DataFrame:
    return df.select(
        "batch_id", "row_no", F.lit(error).alias("error"), ear.alias("ear"),
        "period", "plot", "stake", "species", "sex", "tag", "note2", "ltag", "note3",
        (suggestions if suggestions is not None else F.array().cast("array<string>")).alias("suggestions"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))


def _tag_records(recent: DataFrame) -> DataFrame:
    """What recent history records of each ear's tags: one row per ear, tag, species and sex, with the number
    of captures. All tag checks share it, so recent history is read once."""
    ears = F.array(*[F.struct(F.lit(ear).alias("ear"), F.col(column).alias("tag"))
                     for ear, (column, _) in checks.EAR_COLUMNS.items()])
    return materialize(recent.select("species", "sex", F.inline(ears)).filter("tag IS NOT NULL")
                       .groupBy("ear", "tag", "species", "sex").agg(F.count(F.lit(1)).alias("captures")))


def validation_issues(batch: DataFrame, recent: DataFrame, species: DataFrame | None = None) -> DataFrame:
    """All problems of a cleaned batch against cleaned recent history, one row per line,
    problem and ear. Unmarked new tags carry suggested known tags (mistyping or misreading).
    With a species list, codes that it lacks are problems too."""
    records = _tag_records(recent)
    known = records.select("ear", "tag").distinct()
    lines = matching.ear_tags(batch, ["note2", "note3", *LINE_KEY])
    tags = lines.select("ear", "tag").distinct()
    held = bounded_broadcast(tags)
    seen = materialize(records.join(held, ["ear", "tag"], "left_semi"))
    suspects = materialize(tags.join(seen, ["ear", "tag"], "left_anti"))

    obscured = checks.obscured_tags(batch)
    starred = lines.filter((F.col("ear") == "right") & checks.is_star("note2")).join(seen, ["ear", "tag"], "left_semi")
    issues = [
        _issue(obscured, "obscured tag", F.col("ear"),
               detail=F.concat(F.lit("unreadable characters: "), F.col("x_count").cast("string"))),
        _issue(batch.join(starred.select(*LINE_KEY), LINE_KEY, "left_semi"), "known tag marked new", F.lit("right")),
        _issue(checks.changed_tags(batch), "changed tag",
               F.when(checks.is_star("note2"), "right").otherwise("left")),
    ]
    suggested = (matching.suggestion_pairs(suspects, known).groupBy("ear", F.col("suspect").alias("tag"))
                 .agg(F.sort_array(F.collect_set("candidate")).alias("suggestions")))
    marked = F.when(F.col("ear") == "right", checks.is_star("note2")).otherwise(checks.is_star("note3"))
    unmarked = (lines.filter(~marked).join(suspects, ["ear", "tag"], "left_semi").join(suggested, ["ear", "tag"], "left")
                .select(*LINE_KEY, "ear", "suggestions"))
    issues.append(_issue(batch.join(unmarked, LINE_KEY), "new tag not marked", F.col("ear"),
                         F.coalesce(F.col("suggestions"), F.array().cast("array<string>"))))
    # Per line: how many recent captures disagree, and the distinct species/sex they record
    # (bounded by the code lists, however many captures a tag has).
    old = seen.filter("ear = 'right'").select("tag", F.col("species").alias("_species"), F.col("sex").alias("_sex"), "captures")
    differs = (F.col("_species") != F.col("species")) | (F.col("_sex") != F.col("sex"))
    conflicts = (batch.select(*LINE_KEY, "tag", "species", "sex").join(old, "tag").filter(F.coalesce(differs, F.lit(False)))
                 .groupBy(*LINE_KEY)
                 .agg(F.sum("captures").alias("_n"),
                      F.sort_array(F.collect_set(F.concat_ws(" ", F.coalesce("_species", F.lit("-")),
                                                             F.coalesce("_sex", F.lit("-"))))).alias("_seen"))
                 .select(*LINE_KEY, F.concat(F.col("_n").cast("string"), F.lit(" recent captures record "),
                                             F.concat_ws(", ", "_seen")).alias("detail")))
    issues.append(_issue(batch.join(conflicts, LINE_KEY), "species or sex conflict", F.lit("right"), detail=F.col("detail")))
    if species is not None:
        listed = species.select(clean_code("species_code").alias("species")).distinct()
        issues.append(_issue(batch.filter("species IS NOT NULL").join(bounded_broadcast(listed), "species", "left_anti"),
                             "unlisted species", F.lit(None).cast("string"), detail=F.col("species")))
    return reduce(DataFrame.unionByName, issues).select(*ISSUE_COLUMNS)


def review(entry_rows: DataFrame, history_rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """First run: typing differences and lines present in one typing only, as far as they await a decision,
    and every validation problem of the first typing, in one table for a person to decide."""
    pairs = materialize(entries.pair_copies(entry_rows))
    recent = checks.recent_window(history_rows)
    batch = materialize(checks.new_batch(entry_rows))
    waiting = entries.unsettled_lines(pairs, decisions)
    pairs = pairs.join(waiting, LINE_KEY)
    diffs = entries.entry_differences(pairs).groupBy(*LINE_KEY).agg(
        F.concat_ws("; ", F.sort_array(F.collect_list(F.concat(
            F.col("field"), F.lit(": "), F.coalesce(F.col("first_value"), F.lit("NULL")), F.lit(" | "),
            F.coalesce(F.col("second_value"), F.lit("NULL")))))).alias("detail"))
    single = entries.compare_entries(pairs).filter(F.col("status").isin("only_first", "only_second"))
    typing = (diffs.withColumn("error", F.lit("typings differ"))
              .unionByName(single.select(*LINE_KEY, F.col("status").alias("detail"))
                           .withColumn("error", F.lit("line in one typing only"))))
    shown = ["period", "plot", "stake", "species", "sex", "tag", "note2", "ltag", "note3"]
    typed = clean_codes(pairs.select(*LINE_KEY, "reason", F.coalesce("first", "second").alias("_line")).select(
        *LINE_KEY, "reason", *[F.col(f"_line.{c}").alias(c) for c in shown]), checks.CHECKED_CODES)
    typing = typing.join(typed, LINE_KEY).select(
        *LINE_KEY, "error", F.lit(None).cast("string").alias("ear"), *shown,
        F.array().cast("array<string>").alias("suggestions"), F.concat_ws("; ", "reason", "detail").alias("detail"))
    return typing.unionByName(validation_issues(batch, recent))


def _winning_patches(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Who set each field of a line last, and when."""
    valid = entries.judge_patches(lines, patches).filter(F.col("reason").isNull())
    win = (valid.groupBy(*LINE_KEY, F.col("_field").alias("field"))
           .agg(F.max(F.struct("made_at", F.col("value").isNotNull().alias("_has"), "value", "who")).alias("_w")))
    return win.select(*LINE_KEY, "field", "_w.who", "_w.made_at")


def _changes_between(before: DataFrame, after: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """The fields that differ between two states of the same rows: keys, field, old_value, new_value."""
    old = before.select(*keys, F.struct(*fields).alias("_old"))
    new = after.select(*keys, F.struct(*fields).alias("_new"))
    return old.join(new, keys).select(*keys, F.explode(entries.changed_fields("_old", "_new", fields)).alias("_c")).select(
        *keys, "_c.*")


def _patch_changes(before: DataFrame, after: DataFrame, patches: DataFrame) -> DataFrame:
    """What cell patches changed, by whom and when."""
    return _changes_between(before, after, LINE_KEY, CAPTURE_COLUMNS).join(
        _winning_patches(before, patches), [*LINE_KEY, "field"])


def _decision_changes(pairs: DataFrame, decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """For each decided line of ``lines`` the choice, and every field that it changes in the first typing."""
    decided = (entries.settle_lines(pairs, decisions).filter("basis = 'decision'").join(lines.select(*LINE_KEY), LINE_KEY, "left_semi")
               .join(decisions.select(*LINE_KEY, "choice", F.col("decided_by").alias("who"), F.col("decided_at").alias("made_at")), LINE_KEY))
    choice = F.struct(F.lit("choice").alias("field"), F.lit(None).cast("string").alias("old_value"),
                      F.lower(F.trim("choice")).alias("new_value"))
    changed = F.concat(F.array(choice), entries.changed_fields("first", "settled"))
    return decided.select(*LINE_KEY, "who", "made_at", F.inline(changed))


def _step(changes: DataFrame, step: str, location: str = "newdata") -> DataFrame:
    """Changes in the columns of the change log."""
    kinds = {"id": "bigint", "who": "string", "made_at": "timestamp", "batch_id": "string", "row_no": "bigint"}
    known = changes.withColumns({c: F.lit(None).cast(kind) for c, kind in kinds.items() if c not in changes.columns})
    return known.withColumns({"step": F.lit(step), "location": F.lit(location)}).select(*CHANGE_COLUMNS)


def problem_outcomes(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Every validation problem before or after the fixes, with its outcome.

    ``solution`` is ``y`` if the problem is gone and ``n`` if it is there after the fixes. ``origin`` tells whether
    it was ``typed`` or came with a ``fix``. ``who`` and ``change`` name the changes of the line (``changes``: line key,
    field, new_value, who) that bear on the problem. ``location`` is ``database`` for a problem that is gone without
    any, because stored history was corrected, and else ``batch``.
    """
    shown = ["period", "plot", "species", "sex", "tag", "ltag"]
    key = [*LINE_KEY, "error", "_ear"]

    def side(issues: DataFrame, name: str) -> DataFrame:
        return issues.select(*LINE_KEY, "error", F.coalesce("ear", F.lit("")).alias("_ear"), F.struct(*shown).alias(name))

    both = side(before, "_before").join(side(after, "_after"), key, "full")
    relevant = F.create_map(*[x for e, fs in FIELDS_FOR_ERROR.items() for x in (F.lit(e), F.array(*map(F.lit, fs)))])
    fixes = (both.select(*LINE_KEY, "error").distinct().join(changes, LINE_KEY)
             .filter(F.array_contains(relevant[F.col("error")], F.col("field")))
             .groupBy(*LINE_KEY, "error")
             .agg(F.concat_ws(", ", F.sort_array(F.collect_set("who"))).alias("who"),
                  # Of a field that several steps change, the last step in the order of the ingest counts.
                  F.map_from_entries(F.sort_array(F.collect_list(F.struct("field", "new_value")))).alias("change")))
    gone = F.col("_after").isNull()
    line = F.coalesce("_before", "_after")
    return both.join(fixes, [*LINE_KEY, "error"], "left").select(
        *LINE_KEY, line["period"].alias("period"), "error", F.nullif("_ear", F.lit("")).alias("ear"),
        F.when(gone, "y").otherwise("n").alias("solution"),
        F.when(F.col("_before").isNull(), "fix").otherwise("typed").alias("origin"),
        F.when(gone & F.col("change").isNull(), "database").otherwise("batch").alias("location"),
        F.nullif(F.col("who"), F.lit("")).alias("who"), *[line[c].alias(c) for c in shown[1:]],
        F.to_json("change").alias("change"))


def _last_changes(changes: DataFrame) -> DataFrame:
    """The last value that each field of a line was given, and everyone who changed it."""
    order = F.array_position(F.array(*map(F.lit, ("decision", "patch", "correction", "tag repair"))), F.col("step"))
    last = F.max(F.struct(order.alias("order"), "new_value"))
    named = F.concat_ws(", ", F.sort_array(F.collect_set("who")))
    return changes.groupBy(*LINE_KEY, "field").agg(last["new_value"].alias("new_value"), F.nullif(named, F.lit("")).alias("who"))


def error_log(entry_rows: DataFrame, history_rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Every validation problem of the first typing, and every one that the reviewers' cell patches bring in,
    with its outcome after these patches: see ``problem_outcomes``."""
    recent = checks.recent_window(history_rows)
    lines = materialize(entries.copy_lines(entry_rows, 1).select(*LINE_KEY, *CAPTURE_COLUMNS))
    patched = materialize(entries.patch_cells(lines, patches))
    before = validation_issues(clean_codes(lines, checks.CHECKED_CODES), recent)
    after = validation_issues(clean_codes(patched, checks.CHECKED_CODES), recent)
    return problem_outcomes(before, after, _patch_changes(lines, patched, patches))


@dataclass
class CaptureIngestResult:
    """``appended``: new history rows. ``changed``: stored rows as corrected and with replaced tags. ``history``: all
    rows after the ingest. ``issues``: problems left in the appended lines. ``log``: all their problems with the
    outcome. ``changes``: every changed field. ``unsettled``: undecided lines, whose sheets wait. ``tag_changes``:
    stored rows that took a replaced tag."""

    appended: DataFrame
    changed: DataFrame
    history: DataFrame
    issues: DataFrame
    log: DataFrame
    changes: DataFrame
    unsettled: DataFrame
    tag_changes: DataFrame


def ingest(entry_rows: DataFrame, decisions: DataFrame, patches: DataFrame, corrections_rows: DataFrame,
           history_rows: DataFrame, species: DataFrame) -> CaptureIngestResult:
    """Second run: lines of complete sheets, patched, corrected, repaired, numbered and appended.

    A sheet with a line that the merge cannot settle stays out as a whole. Problems that remain in the other lines
    are logged and do not block the append; a species code that the list lacks is such a problem. Stored history
    takes its reviewed corrections and the replaced ear tags of the new lines before the new rows are added. Lines
    stored by an earlier run are left alone, so a rerun adds nothing.
    """
    pairs = materialize(entries.pair_copies(entry_rows))
    merged = materialize(history.unloaded_lines(entries.ready_lines(pairs, decisions), history_rows))
    patched = materialize(entries.patch_cells(merged, patches))
    corrected = materialize(corrections.apply_corrections(patched, corrections_rows, target="batch"))
    before = F.struct(*HISTORY_COLUMNS).alias("_before")
    stored = corrections.apply_corrections(history_rows.select(*HISTORY_COLUMNS, before), corrections_rows, target="history")
    recent = checks.recent_window(stored.drop("_before"))
    repaired, _ = matching.repair_obscured_tags(clean_codes(corrected, checks.CHECKED_CODES), recent)
    new_tags = repaired.filter("repaired IS NOT NULL").select(
        *LINE_KEY, F.col("tag").alias("_tag"), F.col("ltag").alias("_ltag"), "repaired")
    fixed = materialize(
        corrected.join(new_tags, LINE_KEY, "left")
        .withColumn("tag", F.when(F.col("repaired") == "right", F.col("_tag")).otherwise(F.col("tag")))
        .withColumn("ltag", F.when(F.col("repaired") == "left", F.col("_ltag")).otherwise(F.col("ltag")))
        .select(*LINE_KEY, *CAPTURE_COLUMNS))
    clean = clean_codes(fixed, checks.CHECKED_CODES)

    tag_changes = materialize(matching.propagate_tag_changes(stored, matching.tag_changes(clean)))
    replaced = bounded_broadcast(tag_changes.select("id", F.struct(*_TAG_FIELDS).alias("_new")))
    after = stored.join(replaced, "id", "left").select("_before", *[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in _TAG_FIELDS else F.col(c)
        for c in HISTORY_COLUMNS])
    changed = materialize(after.filter(~F.struct(*HISTORY_COLUMNS).eqNullSafe(F.col("_before"))).select(*HISTORY_COLUMNS))

    appended = materialize(history.numbered_rows(fixed, history_rows))
    batch_changes = materialize(reduce(DataFrame.unionByName, [
        _step(_decision_changes(pairs, decisions, merged), "decision"),
        _step(_patch_changes(merged, patched, patches), "patch"),
        _step(corrections.corrected_fields(patched, corrections_rows, "batch", *LINE_KEY), "correction"),
        _step(_changes_between(corrected, fixed, LINE_KEY, ["tag", "ltag"]), "tag repair")]))
    old_tags = stored.select("id", *LINE_KEY, *_TAG_FIELDS).join(replaced, "id")
    changes = batch_changes.unionByName(_step(
        corrections.corrected_fields(history_rows, corrections_rows, "history", "id", *LINE_KEY), "correction", "database")).unionByName(
        _step(old_tags.select("id", *LINE_KEY, F.struct(*_TAG_FIELDS).alias("_old"), "_new").select(
            "id", *LINE_KEY, F.inline(entries.changed_fields("_old", "_new", _TAG_FIELDS))), "tag change", "database"))

    issues = materialize(validation_issues(clean, recent, species))
    found = validation_issues(clean_codes(merged, checks.CHECKED_CODES), checks.recent_window(history_rows), species)
    return CaptureIngestResult(
        appended=appended, changed=changed, history=history.with_batch(after, appended), issues=issues,
        log=problem_outcomes(found, issues, _last_changes(batch_changes)), changes=changes,
        unsettled=entries.unsettled_lines(pairs, decisions), tag_changes=tag_changes)


def ready_rows(entry_rows: DataFrame, decisions: DataFrame, history_rows: DataFrame) -> DataFrame:
    """History rows for the agreed or decided lines of complete datasheets, exactly as typed or decided, that
    history doesn't hold yet."""
    pairs = materialize(entries.pair_copies(entry_rows))
    return history.numbered_rows(entries.ready_lines(pairs, decisions), history_rows)


@dataclass
class SheetLoad:
    """``added``: number of rows. ``held``: undecided lines, whose sheets wait. ``unlisted``: species codes among the
    new rows that the species list lacks, with their number of rows."""

    added: int
    held: DataFrame
    unlisted: DataFrame


def load_sheets(entry_rows: DataFrame, decisions: DataFrame, species: DataFrame, history_path: str) -> SheetLoad:
    """Append the complete datasheets to the history table at ``history_path``. A rerun adds no row."""
    from fieldledger.sources.sinks import append_rows

    rows = materialize(ready_rows(entry_rows, decisions, entry_rows.sparkSession.read.parquet(history_path)))
    codes = rows.select(clean_code("species").alias("species")).filter("species IS NOT NULL").groupBy("species").count()
    listed = species.select(clean_code("species_code").alias("species"))
    held = entries.unsettled_lines(entries.pair_copies(entry_rows), decisions)
    return SheetLoad(append_rows(rows, history_path), held, codes.join(listed, "species", "left_anti"))


def append_to_history(entry_rows: DataFrame, history_path: str) -> int:
    """Append the first typing's lines not stored yet to the history table at
    ``history_path`` with fresh ids, and return the number of rows added.

    The new rows are numbered and checkpointed before the append, so the table being
    appended to is read once; a rerun after a stop finds the lines stored and adds none.
    """
    from fieldledger.sources.sinks import append_rows

    spark = entry_rows.sparkSession
    stored = spark.read.parquet(history_path)
    fresh = materialize(history.rows_to_append(entry_rows, stored))
    return append_rows(fresh, history_path)


def repair_identities(history_rows: DataFrame, path: str) -> DataFrame:
    """Write stored history with every animal's settled species and sex to ``path``, a new table of as many
    rows, and return the captures that changed."""
    fixes = materialize(animals.identity_fixes(history_rows))
    animals.with_repaired_identities(history_rows, fixes).write.parquet(path)
    return animals.identity_changes(history_rows, fixes)


def save_reconciled(entry_rows: DataFrame, decisions: DataFrame, path: str) -> DataFrame:
    """Write the merged batch as a table and return the lines left unsettled, with reasons."""
    pairs = materialize(entries.pair_copies(entry_rows))
    entries.reconcile(pairs, decisions).write.mode("overwrite").parquet(path)
    return entries.unsettled_lines(pairs, decisions)


def load_capture_files(spark, root: str, rejects_path: str) -> DataFrame:
    """Typed load of capture CSV files; lines that do not fit the schema are written, with
    their file and line number, to the rejects table at ``rejects_path``."""
    from fieldledger.sources.files import read_captures

    rows, rejects = read_captures(spark, root)
    rejects.write.mode("append").parquet(rejects_path)
    return rows


def write_ingest(result: CaptureIngestResult, warehouse: str, run_id: str) -> None:
    """Write one ingest run: the issues, both logs and the held-back lines under the run id, and last the
    history. New rows are added; only census years with changed captures are written anew. Until that last
    step readers see the history as it was, so a run that stops midway can simply be run again."""
    for name, df in (("capture_issues", result.issues), ("capture_error_log", result.log),
                     ("capture_changes", result.changes), ("unsettled_lines", result.unsettled)):
        wh.overwrite_partitions(df.withColumn("run_id", F.lit(run_id)), warehouse, name, ["run_id"])
    if history_store.exists(result.history.sparkSession, warehouse):
        history_store.apply_load(result.appended, result.changed, warehouse, run_id)
    else:
        history_store.create(result.history, warehouse, run_id)
