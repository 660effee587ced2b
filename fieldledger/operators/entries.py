"""Double entry: two independent typings of each datasheet are paired line by line,
compared, and merged with a reviewer's decisions into one batch.

A line is a (batch_id, row_no). Lines are paired with one full outer join on that key, so
every line of either typing appears once; whole lines compare as structs, null-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_codes
from fieldledger.functions.text import typed_from_text, value_text
from fieldledger.operators.common import copy_lines, line_struct, materialize
from fieldledger.schemas import CAPTURE_COLUMNS, CAPTURE_FIELDS, CAPTURE_TYPES, CODE_COLUMNS, LINE_KEY


def pair_copies(entries: DataFrame) -> DataFrame:
    """(batch_id, row_no, first, second): each line with its two typings as structs;
    a typing that lacks the line is NULL."""
    first = copy_lines(entries, 1).select(*LINE_KEY, line_struct().alias("first"))
    second = copy_lines(entries, 2).select(*LINE_KEY, line_struct().alias("second"))
    return first.join(second, LINE_KEY, "full")


def _status() -> Column:
    return (F.when(F.col("second").isNull(), "only_first")
            .when(F.col("first").isNull(), "only_second")
            .when(F.col("first").eqNullSafe(F.col("second")), "match")
            .otherwise("mismatch"))


def compare_entries(pairs: DataFrame) -> DataFrame:
    """Status of every line: match, mismatch, only_first or only_second."""
    return pairs.select(*LINE_KEY, _status().alias("status"))


def entry_differences(pairs: DataFrame) -> DataFrame:
    """One row per field on which the two typings of a line disagree, with both values as
    text (integers plain, doubles in shortest form, NULL kept)."""
    items = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            value_text(F.col(f"first.{name}"), dtype).alias("first_value"),
            value_text(F.col(f"second.{name}"), dtype).alias("second_value"),
            (~F.col(f"first.{name}").eqNullSafe(F.col(f"second.{name}"))).alias("_differs"),
        )
        for name, dtype in CAPTURE_FIELDS
    ])
    both = pairs.filter(F.col("first").isNotNull() & F.col("second").isNotNull())
    return (both.select(*LINE_KEY, F.inline(F.filter(items, lambda x: x["_differs"])))
            .drop("_differs"))


def decisions_per_line(decisions: DataFrame) -> DataFrame:
    """Decisions grouped per line: how many there are and, when exactly one, its choice
    (trimmed, lower-cased) and replacement."""
    return (decisions.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("n_decisions"),
                 F.first(F.lower(F.trim(F.col("choice")))).alias("choice"),
                 F.first("replacement").alias("replacement")))


def settle_lines(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every line with how it is settled: ``settled`` (the chosen line, NULL when
    unsettled), ``basis`` (match or decision) and ``reason`` for unsettled lines."""
    per_line = decisions_per_line(decisions)
    joined = pairs.join(per_line, LINE_KEY, "left")
    n = F.coalesce(F.col("n_decisions"), F.lit(0))
    match = F.col("first").isNotNull() & F.col("first").eqNullSafe(F.col("second"))
    replacement = F.col("replacement")
    chosen = (F.when(F.col("choice") == "first", F.col("first"))
              .when(F.col("choice") == "second", F.col("second"))
              .when(F.col("choice") == "replace", replacement))
    decided = (n == 1) & chosen.isNotNull()
    return joined.select(
        *LINE_KEY, "first", "second",
        F.when(match, F.col("first")).when(decided, chosen).alias("settled"),
        F.when(match, "match").when(decided, "decision").alias("basis"),
        F.when(match | decided, F.lit(None).cast("string"))
        .when(n == 0, "no decision")
        .when(n > 1, "several decisions")
        .otherwise("missing choice").alias("reason"),
    )


def reconcile(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The merged batch: agreed lines, and differing lines settled by exactly one decision,
    with the 28 capture columns exactly as taken."""
    settled = settle_lines(pairs, decisions).filter(F.col("settled").isNotNull())
    return settled.select(*LINE_KEY, *[F.col(f"settled.{c}").alias(c) for c in CAPTURE_COLUMNS])


def ready_lines(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The merged batch without the datasheets that still have an unsettled line: these wait as a whole."""
    lines = settle_lines(pairs, decisions)
    held = lines.filter(F.col("settled").isNull()).select("batch_id").distinct()
    return (lines.filter(F.col("settled").isNotNull()).join(held, "batch_id", "left_anti")
            .select(*LINE_KEY, *[F.col(f"settled.{c}").alias(c) for c in CAPTURE_COLUMNS]))


def unsettled_lines(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lines the merge holds back, with the reason: no decision, several decisions or
    missing choice."""
    return (settle_lines(pairs, decisions).filter(F.col("settled").isNull())
            .select(*LINE_KEY, "reason"))


def batch_readiness(pairs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per datasheet: lines, agreed lines, decided lines, held lines and whether it is ready."""
    lines = settle_lines(pairs, decisions)
    return (lines.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("basis") == "match").alias("n_match"),
                 F.count_if(F.col("basis") == "decision").alias("n_decided"))
            .withColumn("n_held", F.col("n_lines") - F.col("n_match") - F.col("n_decided"))
            .withColumn("ready", F.col("n_held") == 0))


def repeated_lines(entries: DataFrame) -> DataFrame:
    """Lines typed twice within one typing of a sheet: every line of a group of equal lines
    except the first, with the first line's row_no.

    Lines are first counted by a hash; only those that share one are compared as a whole.
    """
    typing = ["batch_id", "copy"]
    hashed = entries.select(*typing, "row_no", F.xxhash64(*CAPTURE_COLUMNS).alias("_hash"), line_struct().alias("_line"))
    shared = hashed.groupBy(*typing, "_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    alike = materialize(hashed.join(shared.drop("_n"), [*typing, "_hash"], "left_semi"))
    firsts = alike.groupBy(*typing, "_line").agg(F.min("row_no").alias("first_row_no"))
    return (alike.join(firsts, [*typing, "_line"]).filter(F.col("row_no") != F.col("first_row_no"))
            .select(*typing, "row_no", "first_row_no"))


def clean_entry_codes(entries: DataFrame) -> DataFrame:
    """Typed lines with every coded text field cleaned; note4 and numbers unchanged."""
    return clean_codes(entries, CODE_COLUMNS)


# ---- single-cell patches --------------------------------------------------------------

_INT_COLUMNS = [n for n, t in CAPTURE_FIELDS if t.typeName() == "integer"]
_DOUBLE_COLUMNS = [n for n, t in CAPTURE_FIELDS if t.typeName() == "double"]


def _readable(field: Column, value: Column) -> Column:
    """True when a patch value fits its column: NULL always; numbers must parse."""
    as_int = typed_from_text(value, CAPTURE_TYPES["mo"])
    as_double = typed_from_text(value, CAPTURE_TYPES["wgt"])
    return (value.isNull()
            | (field.isin(_INT_COLUMNS) & as_int.isNotNull())
            | (field.isin(_DOUBLE_COLUMNS) & as_double.isNotNull())
            | (~field.isin(_INT_COLUMNS + _DOUBLE_COLUMNS)))


def judge_patches(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Every patch with its normalised field and ``reason`` (NULL when it applies):
    unknown field, unreadable value or line not found."""
    p = patches.withColumn("_field", F.lower(F.trim(F.col("field"))))
    present = lines.select(*LINE_KEY).withColumn("_found", F.lit(True))
    p = p.join(present, LINE_KEY, "left")
    reason = (F.when(~F.col("_field").isin(CAPTURE_COLUMNS), "unknown field")
              .when(~_readable(F.col("_field"), F.col("value")), "unreadable value")
              .when(F.col("_found").isNull(), "line not found"))
    return p.withColumn("reason", reason).drop("_found")


def patch_cells(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply single-cell fixes to lines keyed by (batch_id, row_no).

    Per cell the latest valid patch wins (ties: greatest value, NULL lowest). Patches are
    pivoted to one row per line over the fixed column list, then joined to the lines once.
    """
    valid = judge_patches(lines, patches).filter(F.col("reason").isNull())
    winner = F.max(F.struct(F.col("made_at"), F.col("value").isNotNull().alias("_has"),
                            F.col("value").alias("value")))
    pivoted = (valid.groupBy(*LINE_KEY).pivot("_field", CAPTURE_COLUMNS).agg(winner))
    pivoted = pivoted.select(*LINE_KEY, *[F.col(c).alias(f"_p_{c}") for c in CAPTURE_COLUMNS])
    joined = lines.join(pivoted, LINE_KEY, "left")
    out = []
    for name, dtype in CAPTURE_FIELDS:
        patch = F.col(f"_p_{name}")
        new_value = typed_from_text(patch["value"], dtype) if dtype.typeName() != "string" else patch["value"]
        out.append(F.when(patch.isNotNull(), new_value).otherwise(F.col(name)).cast(dtype).alias(name))
    return joined.select(*LINE_KEY, *out)


def ignored_patches(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Patches that change nothing, with the reason."""
    return (judge_patches(lines, patches).filter(F.col("reason").isNotNull())
            .select(*LINE_KEY, "field", "value", "who", "made_at", "reason"))



def changed_fields(old: str, new: str, fields: Sequence[str] = CAPTURE_COLUMNS) -> Column:
    """The fields in which two structs of a line differ: name, old and new value as text."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.struct(
            F.lit(c).alias("field"), value_text(f"{old}.{c}", CAPTURE_TYPES[c]).alias("old_value"),
            value_text(f"{new}.{c}", CAPTURE_TYPES[c]).alias("new_value"))) for c in fields]))


# Plain-SQL statements of what the double-entry queries return.
_PAIRS = """
SELECT coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.row_no, b.row_no) AS row_no,
       a.batch_id IS NOT NULL AS has_a, b.batch_id IS NOT NULL AS has_b,
       (a.batch_id IS NOT NULL AND b.batch_id IS NOT NULL
        AND a.mo IS NOT DISTINCT FROM b.mo
      AND a.dy IS NOT DISTINCT FROM b.dy
      AND a.yr IS NOT DISTINCT FROM b.yr
      AND a.period IS NOT DISTINCT FROM b.period
      AND a.plot IS NOT DISTINCT FROM b.plot
      AND a.note1 IS NOT DISTINCT FROM b.note1
      AND a.stake IS NOT DISTINCT FROM b.stake
      AND a.species IS NOT DISTINCT FROM b.species
      AND a.sex IS NOT DISTINCT FROM b.sex
      AND a.age IS NOT DISTINCT FROM b.age
      AND a.reprod IS NOT DISTINCT FROM b.reprod
      AND a.testes IS NOT DISTINCT FROM b.testes
      AND a.vagina IS NOT DISTINCT FROM b.vagina
      AND a.pregnant IS NOT DISTINCT FROM b.pregnant
      AND a.nipples IS NOT DISTINCT FROM b.nipples
      AND a.lactation IS NOT DISTINCT FROM b.lactation
      AND a.hfl IS NOT DISTINCT FROM b.hfl
      AND a.wgt IS NOT DISTINCT FROM b.wgt
      AND a.tag IS NOT DISTINCT FROM b.tag
      AND a.note2 IS NOT DISTINCT FROM b.note2
      AND a.ltag IS NOT DISTINCT FROM b.ltag
      AND a.note3 IS NOT DISTINCT FROM b.note3
      AND a.prevrt IS NOT DISTINCT FROM b.prevrt
      AND a.prevlet IS NOT DISTINCT FROM b.prevlet
      AND a.nestdir IS NOT DISTINCT FROM b.nestdir
      AND a.neststk IS NOT DISTINCT FROM b.neststk
      AND a.note4 IS NOT DISTINCT FROM b.note4
      AND a.note5 IS NOT DISTINCT FROM b.note5) AS same
FROM (SELECT * FROM capture_entries WHERE copy = 1) a
FULL JOIN (SELECT * FROM capture_entries WHERE copy = 2) b USING (batch_id, row_no)
"""

ENTRY_COMPARISON_SQL = f"""
WITH pairs AS ({_PAIRS})
SELECT batch_id, row_no,
       CASE WHEN NOT has_b THEN 'only_first' WHEN NOT has_a THEN 'only_second'
            WHEN same THEN 'match' ELSE 'mismatch' END AS status
FROM pairs
"""

ENTRY_DIFFERENCES_SQL = """
WITH a AS (SELECT * FROM capture_entries WHERE copy = 1),
     b AS (SELECT * FROM capture_entries WHERE copy = 2)
SELECT a.batch_id, a.row_no, 'mo' AS field, CAST(a.mo AS VARCHAR) AS first_value, CAST(b.mo AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.mo IS DISTINCT FROM b.mo
UNION ALL
SELECT a.batch_id, a.row_no, 'dy' AS field, CAST(a.dy AS VARCHAR) AS first_value, CAST(b.dy AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.dy IS DISTINCT FROM b.dy
UNION ALL
SELECT a.batch_id, a.row_no, 'yr' AS field, CAST(a.yr AS VARCHAR) AS first_value, CAST(b.yr AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.yr IS DISTINCT FROM b.yr
UNION ALL
SELECT a.batch_id, a.row_no, 'period' AS field, CAST(a.period AS VARCHAR) AS first_value, CAST(b.period AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.period IS DISTINCT FROM b.period
UNION ALL
SELECT a.batch_id, a.row_no, 'plot' AS field, CAST(a.plot AS VARCHAR) AS first_value, CAST(b.plot AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.plot IS DISTINCT FROM b.plot
UNION ALL
SELECT a.batch_id, a.row_no, 'note1' AS field, CAST(a.note1 AS VARCHAR) AS first_value, CAST(b.note1 AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.note1 IS DISTINCT FROM b.note1
UNION ALL
SELECT a.batch_id, a.row_no, 'stake' AS field, CAST(a.stake AS VARCHAR) AS first_value, CAST(b.stake AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.stake IS DISTINCT FROM b.stake
UNION ALL
SELECT a.batch_id, a.row_no, 'species' AS field, CAST(a.species AS VARCHAR) AS first_value, CAST(b.species AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.species IS DISTINCT FROM b.species
UNION ALL
SELECT a.batch_id, a.row_no, 'sex' AS field, CAST(a.sex AS VARCHAR) AS first_value, CAST(b.sex AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.sex IS DISTINCT FROM b.sex
UNION ALL
SELECT a.batch_id, a.row_no, 'age' AS field, CAST(a.age AS VARCHAR) AS first_value, CAST(b.age AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.age IS DISTINCT FROM b.age
UNION ALL
SELECT a.batch_id, a.row_no, 'reprod' AS field, CAST(a.reprod AS VARCHAR) AS first_value, CAST(b.reprod AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.reprod IS DISTINCT FROM b.reprod
UNION ALL
SELECT a.batch_id, a.row_no, 'testes' AS field, CAST(a.testes AS VARCHAR) AS first_value, CAST(b.testes AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.testes IS DISTINCT FROM b.testes
UNION ALL
SELECT a.batch_id, a.row_no, 'vagina' AS field, CAST(a.vagina AS VARCHAR) AS first_value, CAST(b.vagina AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.vagina IS DISTINCT FROM b.vagina
UNION ALL
SELECT a.batch_id, a.row_no, 'pregnant' AS field, CAST(a.pregnant AS VARCHAR) AS first_value, CAST(b.pregnant AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.pregnant IS DISTINCT FROM b.pregnant
UNION ALL
SELECT a.batch_id, a.row_no, 'nipples' AS field, CAST(a.nipples AS VARCHAR) AS first_value, CAST(b.nipples AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.nipples IS DISTINCT FROM b.nipples
UNION ALL
SELECT a.batch_id, a.row_no, 'lactation' AS field, CAST(a.lactation AS VARCHAR) AS first_value, CAST(b.lactation AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.lactation IS DISTINCT FROM b.lactation
UNION ALL
SELECT a.batch_id, a.row_no, 'hfl' AS field, CAST(a.hfl AS VARCHAR) AS first_value, CAST(b.hfl AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.hfl IS DISTINCT FROM b.hfl
UNION ALL
SELECT a.batch_id, a.row_no, 'wgt' AS field, CAST(a.wgt AS VARCHAR) AS first_value, CAST(b.wgt AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.wgt IS DISTINCT FROM b.wgt
UNION ALL
SELECT a.batch_id, a.row_no, 'tag' AS field, CAST(a.tag AS VARCHAR) AS first_value, CAST(b.tag AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.tag IS DISTINCT FROM b.tag
UNION ALL
SELECT a.batch_id, a.row_no, 'note2' AS field, CAST(a.note2 AS VARCHAR) AS first_value, CAST(b.note2 AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.note2 IS DISTINCT FROM b.note2
UNION ALL
SELECT a.batch_id, a.row_no, 'ltag' AS field, CAST(a.ltag AS VARCHAR) AS first_value, CAST(b.ltag AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.ltag IS DISTINCT FROM b.ltag
UNION ALL
SELECT a.batch_id, a.row_no, 'note3' AS field, CAST(a.note3 AS VARCHAR) AS first_value, CAST(b.note3 AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.note3 IS DISTINCT FROM b.note3
UNION ALL
SELECT a.batch_id, a.row_no, 'prevrt' AS field, CAST(a.prevrt AS VARCHAR) AS first_value, CAST(b.prevrt AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.prevrt IS DISTINCT FROM b.prevrt
UNION ALL
SELECT a.batch_id, a.row_no, 'prevlet' AS field, CAST(a.prevlet AS VARCHAR) AS first_value, CAST(b.prevlet AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.prevlet IS DISTINCT FROM b.prevlet
UNION ALL
SELECT a.batch_id, a.row_no, 'nestdir' AS field, CAST(a.nestdir AS VARCHAR) AS first_value, CAST(b.nestdir AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.nestdir IS DISTINCT FROM b.nestdir
UNION ALL
SELECT a.batch_id, a.row_no, 'neststk' AS field, CAST(a.neststk AS VARCHAR) AS first_value, CAST(b.neststk AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.neststk IS DISTINCT FROM b.neststk
UNION ALL
SELECT a.batch_id, a.row_no, 'note4' AS field, CAST(a.note4 AS VARCHAR) AS first_value, CAST(b.note4 AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.note4 IS DISTINCT FROM b.note4
UNION ALL
SELECT a.batch_id, a.row_no, 'note5' AS field, CAST(a.note5 AS VARCHAR) AS first_value, CAST(b.note5 AS VARCHAR) AS second_value FROM a JOIN b USING (batch_id, row_no) WHERE a.note5 IS DISTINCT FROM b.note5
"""

_SETTLE = f"""
WITH a AS (SELECT * FROM capture_entries WHERE copy = 1),
     b AS (SELECT * FROM capture_entries WHERE copy = 2),
     d AS (SELECT batch_id, row_no, count(*) AS n, min(lower(trim(choice))) AS choice,
                  first(replacement) AS replacement
           FROM entry_decisions GROUP BY batch_id, row_no),
     p AS (
       SELECT coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.row_no, b.row_no) AS row_no,
              CASE WHEN a.batch_id IS NOT NULL THEN struct_pack(mo := a.mo, dy := a.dy, yr := a.yr, period := a.period, plot := a.plot, note1 := a.note1, stake := a.stake, species := a.species, sex := a.sex, age := a.age, reprod := a.reprod, testes := a.testes, vagina := a.vagina, pregnant := a.pregnant, nipples := a.nipples, lactation := a.lactation, hfl := a.hfl, wgt := a.wgt, tag := a.tag, note2 := a.note2, ltag := a.ltag, note3 := a.note3, prevrt := a.prevrt, prevlet := a.prevlet, nestdir := a.nestdir, neststk := a.neststk, note4 := a.note4, note5 := a.note5) END AS first,
              CASE WHEN b.batch_id IS NOT NULL THEN struct_pack(mo := b.mo, dy := b.dy, yr := b.yr, period := b.period, plot := b.plot, note1 := b.note1, stake := b.stake, species := b.species, sex := b.sex, age := b.age, reprod := b.reprod, testes := b.testes, vagina := b.vagina, pregnant := b.pregnant, nipples := b.nipples, lactation := b.lactation, hfl := b.hfl, wgt := b.wgt, tag := b.tag, note2 := b.note2, ltag := b.ltag, note3 := b.note3, prevrt := b.prevrt, prevlet := b.prevlet, nestdir := b.nestdir, neststk := b.neststk, note4 := b.note4, note5 := b.note5) END AS second,
              (a.batch_id IS NOT NULL AND b.batch_id IS NOT NULL
               AND a.mo IS NOT DISTINCT FROM b.mo
      AND a.dy IS NOT DISTINCT FROM b.dy
      AND a.yr IS NOT DISTINCT FROM b.yr
      AND a.period IS NOT DISTINCT FROM b.period
      AND a.plot IS NOT DISTINCT FROM b.plot
      AND a.note1 IS NOT DISTINCT FROM b.note1
      AND a.stake IS NOT DISTINCT FROM b.stake
      AND a.species IS NOT DISTINCT FROM b.species
      AND a.sex IS NOT DISTINCT FROM b.sex
      AND a.age IS NOT DISTINCT FROM b.age
      AND a.reprod IS NOT DISTINCT FROM b.reprod
      AND a.testes IS NOT DISTINCT FROM b.testes
      AND a.vagina IS NOT DISTINCT FROM b.vagina
      AND a.pregnant IS NOT DISTINCT FROM b.pregnant
      AND a.nipples IS NOT DISTINCT FROM b.nipples
      AND a.lactation IS NOT DISTINCT FROM b.lactation
      AND a.hfl IS NOT DISTINCT FROM b.hfl
      AND a.wgt IS NOT DISTINCT FROM b.wgt
      AND a.tag IS NOT DISTINCT FROM b.tag
      AND a.note2 IS NOT DISTINCT FROM b.note2
      AND a.ltag IS NOT DISTINCT FROM b.ltag
      AND a.note3 IS NOT DISTINCT FROM b.note3
      AND a.prevrt IS NOT DISTINCT FROM b.prevrt
      AND a.prevlet IS NOT DISTINCT FROM b.prevlet
      AND a.nestdir IS NOT DISTINCT FROM b.nestdir
      AND a.neststk IS NOT DISTINCT FROM b.neststk
      AND a.note4 IS NOT DISTINCT FROM b.note4
      AND a.note5 IS NOT DISTINCT FROM b.note5) AS same
       FROM a FULL JOIN b USING (batch_id, row_no))
SELECT p.batch_id, p.row_no, p.same,
       CASE WHEN p.same THEN p.first
            WHEN d.n = 1 AND d.choice = 'first' THEN p.first
            WHEN d.n = 1 AND d.choice = 'second' THEN p.second
            WHEN d.n = 1 AND d.choice = 'replace' THEN d.replacement END AS settled
FROM p LEFT JOIN d USING (batch_id, row_no)
"""

ENTRY_RECONCILE_SQL = f"""
WITH s AS ({_SETTLE})
SELECT batch_id, row_no, settled.mo AS mo, settled.dy AS dy, settled.yr AS yr, settled.period AS period, settled.plot AS plot, settled.note1 AS note1, settled.stake AS stake, settled.species AS species, settled.sex AS sex, settled.age AS age, settled.reprod AS reprod, settled.testes AS testes, settled.vagina AS vagina, settled.pregnant AS pregnant, settled.nipples AS nipples, settled.lactation AS lactation, settled.hfl AS hfl, settled.wgt AS wgt, settled.tag AS tag, settled.note2 AS note2, settled.ltag AS ltag, settled.note3 AS note3, settled.prevrt AS prevrt, settled.prevlet AS prevlet, settled.nestdir AS nestdir, settled.neststk AS neststk, settled.note4 AS note4, settled.note5 AS note5
FROM s WHERE settled IS NOT NULL
"""

BATCH_READINESS_SQL = f"""
WITH s AS ({_SETTLE})
SELECT batch_id, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS n_match,
       CAST(count(*) FILTER (WHERE NOT same AND settled IS NOT NULL) AS BIGINT) AS n_decided,
       CAST(count(*) FILTER (WHERE NOT same AND settled IS NULL) AS BIGINT) AS n_held,
       count(*) FILTER (WHERE NOT same AND settled IS NULL) = 0 AS ready
FROM s GROUP BY batch_id
"""

REPEATED_ENTRY_LINES_SQL = f"""
SELECT batch_id, copy, row_no, first_row_no FROM (
  SELECT batch_id, copy, row_no,
         min(row_no) OVER (PARTITION BY batch_id, copy, mo, dy, yr, period, plot, note1, stake, species, sex, age, reprod, testes, vagina, pregnant, nipples, lactation, hfl, wgt, tag, note2, ltag, note3, prevrt, prevlet, nestdir, neststk, note4, note5) AS first_row_no
  FROM capture_entries)
WHERE row_no <> first_row_no
"""

CAPTURE_CODE_CLEANING_SQL = f"""
SELECT * REPLACE (nullif(upper(regexp_replace(note1, '^\\s+|\\s+$', '', 'g')), '') AS note1, nullif(upper(regexp_replace(species, '^\\s+|\\s+$', '', 'g')), '') AS species, nullif(upper(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')), '') AS sex, nullif(upper(regexp_replace(age, '^\\s+|\\s+$', '', 'g')), '') AS age, nullif(upper(regexp_replace(reprod, '^\\s+|\\s+$', '', 'g')), '') AS reprod, nullif(upper(regexp_replace(testes, '^\\s+|\\s+$', '', 'g')), '') AS testes, nullif(upper(regexp_replace(vagina, '^\\s+|\\s+$', '', 'g')), '') AS vagina, nullif(upper(regexp_replace(pregnant, '^\\s+|\\s+$', '', 'g')), '') AS pregnant, nullif(upper(regexp_replace(nipples, '^\\s+|\\s+$', '', 'g')), '') AS nipples, nullif(upper(regexp_replace(lactation, '^\\s+|\\s+$', '', 'g')), '') AS lactation, nullif(upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), '') AS tag, nullif(upper(regexp_replace(note2, '^\\s+|\\s+$', '', 'g')), '') AS note2, nullif(upper(regexp_replace(ltag, '^\\s+|\\s+$', '', 'g')), '') AS ltag, nullif(upper(regexp_replace(note3, '^\\s+|\\s+$', '', 'g')), '') AS note3, nullif(upper(regexp_replace(prevrt, '^\\s+|\\s+$', '', 'g')), '') AS prevrt, nullif(upper(regexp_replace(prevlet, '^\\s+|\\s+$', '', 'g')), '') AS prevlet, nullif(upper(regexp_replace(nestdir, '^\\s+|\\s+$', '', 'g')), '') AS nestdir, nullif(upper(regexp_replace(note5, '^\\s+|\\s+$', '', 'g')), '') AS note5)
FROM capture_entries
"""


# Plain-SQL statement of the patched first typing: per cell, the winning valid patch.
BATCH_CELL_PATCHES_SQL = """
WITH l AS (SELECT * FROM capture_entries WHERE copy = 1),
p AS (SELECT *, lower(trim(field)) AS f FROM cell_patches),
valid AS (
  SELECT p.* FROM p
  WHERE f IN ('mo', 'dy', 'yr', 'period', 'plot', 'note1', 'stake', 'species', 'sex', 'age', 'reprod', 'testes', 'vagina', 'pregnant', 'nipples', 'lactation', 'hfl', 'wgt', 'tag', 'note2', 'ltag', 'note3', 'prevrt', 'prevlet', 'nestdir', 'neststk', 'note4', 'note5')
    AND (value IS NULL
         OR (f IN ('mo', 'dy', 'yr', 'period', 'plot', 'stake', 'neststk') AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
             AND NOT isnan(TRY_CAST(trim(value) AS DOUBLE))
             AND TRY_CAST(trim(value) AS DOUBLE) = floor(TRY_CAST(trim(value) AS DOUBLE))
             AND abs(TRY_CAST(trim(value) AS DOUBLE)) < 2147483648)
         OR (f IN ('hfl', 'wgt') AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
             AND isfinite(TRY_CAST(trim(value) AS DOUBLE)))
         OR f NOT IN ('mo', 'dy', 'yr', 'period', 'plot', 'stake', 'neststk', 'hfl', 'wgt')))
SELECT l.batch_id, l.row_no,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'mo')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'mo'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.mo END AS mo,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'dy')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'dy'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.dy END AS dy,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'yr')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'yr'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.yr END AS yr,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'period')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'period'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.period END AS period,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'plot')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'plot'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.plot END AS plot,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note1')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note1'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.note1 END AS note1,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'stake')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'stake'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.stake END AS stake,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'species')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'species'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.species END AS species,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'sex')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'sex'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.sex END AS sex,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'age')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'age'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.age END AS age,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'reprod')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'reprod'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.reprod END AS reprod,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'testes')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'testes'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.testes END AS testes,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'vagina')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'vagina'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.vagina END AS vagina,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'pregnant')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'pregnant'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.pregnant END AS pregnant,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'nipples')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'nipples'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.nipples END AS nipples,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'lactation')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'lactation'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.lactation END AS lactation,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'hfl')
       THEN (SELECT TRY_CAST(trim(v.value) AS DOUBLE) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'hfl'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.hfl END AS hfl,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'wgt')
       THEN (SELECT TRY_CAST(trim(v.value) AS DOUBLE) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'wgt'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.wgt END AS wgt,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'tag')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'tag'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.tag END AS tag,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note2')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note2'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.note2 END AS note2,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'ltag')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'ltag'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.ltag END AS ltag,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note3')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note3'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.note3 END AS note3,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'prevrt')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'prevrt'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.prevrt END AS prevrt,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'prevlet')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'prevlet'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.prevlet END AS prevlet,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'nestdir')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'nestdir'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.nestdir END AS nestdir,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'neststk')
       THEN (SELECT CAST(TRY_CAST(trim(v.value) AS DOUBLE) AS INTEGER) FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'neststk'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.neststk END AS neststk,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note4')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note4'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.note4 END AS note4,
  CASE WHEN EXISTS (SELECT 1 FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note5')
       THEN (SELECT v.value FROM valid v WHERE v.batch_id = l.batch_id AND v.row_no = l.row_no AND v.f = 'note5'
             ORDER BY v.made_at DESC, v.value DESC NULLS LAST LIMIT 1)
       ELSE l.note5 END AS note5
FROM l
"""

SHEET_LOAD_SQL = f"""
WITH pairs AS ({_PAIRS}),
d AS (SELECT batch_id, row_no, count(*) AS n, lower(trim(first(choice))) AS choice, first(replacement) AS replacement
      FROM entry_decisions GROUP BY batch_id, row_no),
lines AS (
  SELECT p.batch_id, p.row_no, d.replacement,
         CASE WHEN same THEN 'first' WHEN n = 1 AND choice = 'first' AND has_a THEN 'first'
              WHEN n = 1 AND choice = 'second' AND has_b THEN 'second'
              WHEN n = 1 AND choice = 'replace' AND replacement IS NOT NULL THEN 'replace' END AS taken
  FROM pairs p LEFT JOIN d USING (batch_id, row_no)),
ready AS (SELECT * FROM lines l WHERE NOT EXISTS (SELECT 1 FROM lines u WHERE u.batch_id = l.batch_id AND u.taken IS NULL)),
rows AS (
  SELECT {", ".join("e." + c for c in CAPTURE_COLUMNS)}, r.batch_id, r.row_no
  FROM ready r JOIN capture_entries e
    ON e.batch_id = r.batch_id AND e.row_no = r.row_no AND e.copy = CASE r.taken WHEN 'first' THEN 1 WHEN 'second' THEN 2 END
  UNION ALL
  SELECT {", ".join("replacement." + c for c in CAPTURE_COLUMNS)}, batch_id, row_no FROM ready WHERE taken = 'replace')
SELECT CAST(coalesce((SELECT max(id) FROM capture_history), 0)
            + row_number() OVER (ORDER BY batch_id COLLATE "C", row_no) AS BIGINT) AS id, *
FROM rows r WHERE NOT EXISTS (SELECT 1 FROM capture_history h WHERE h.batch_id = r.batch_id AND h.row_no = r.row_no)
"""
