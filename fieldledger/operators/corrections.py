"""Reviewed corrections of stored or new captures, matched by date, period, plot and stake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.common import bounded_broadcast, copy_lines
from fieldledger.operators.entries import changed_fields
from fieldledger.schemas import CORRECTABLE_COLUMNS, CORRECTION_KEY, LINE_KEY


# Accepted corrections carry 17 values each; fewer of them fit a broadcast than of plain keys.
CORRECTION_BROADCAST_ROWS = 200_000


def _targeted(corrections: DataFrame, target: str) -> DataFrame:
    return corrections.filter(F.lower(F.trim(F.col("target"))) == target)


def accepted_corrections(corrections: DataFrame, target: str = "history") -> DataFrame:
    """One row per correction key carried by exactly one correction for ``target``; keys are
    grouped null-safely, and a key corrected twice is rejected entirely."""
    values = F.struct(*CORRECTABLE_COLUMNS, "who", "made_at")
    return (_targeted(corrections, target).groupBy(*CORRECTION_KEY)
            .agg(F.count(F.lit(1)).alias("_n"), F.first(values).alias("_values"))
            .filter(F.col("_n") == 1).drop("_n"))


def apply_corrections(rows: DataFrame, corrections: DataFrame, target: str = "history") -> DataFrame:
    """Replace all 17 correctable values (NULLs included) on every row whose key equals an
    accepted correction's key. The row count never changes.

    Accepted corrections are one row per key; within the broadcast bound they are joined
    map-side and the corrected rows are never shuffled.
    """
    joined = _with_correction(rows, corrections, target)
    hit = F.col("_values").isNotNull()
    out = [F.when(hit, F.col(f"_values.{c}")).otherwise(F.col(c)).alias(c)
           if c in CORRECTABLE_COLUMNS else F.col(c) for c in rows.columns]
    return joined.select(*out)


def _with_correction(rows: DataFrame, corrections: DataFrame, target: str, how: str = "left") -> DataFrame:
    """Rows with the values of their accepted correction as ``_values``."""
    accepted = accepted_corrections(corrections, target)
    acc = bounded_broadcast(accepted.select(*[F.col(k).alias(f"_k_{k}") for k in CORRECTION_KEY], "_values"),
                            CORRECTION_BROADCAST_ROWS)
    cond = reduce(lambda a, b: a & b,
                  [rows[k].eqNullSafe(acc[f"_k_{k}"]) for k in CORRECTION_KEY])
    return rows.join(acc, cond, how)


def corrected_fields(rows: DataFrame, corrections: DataFrame, target: str, *keys: str | Column) -> DataFrame:
    """Every field of ``rows`` that accepted corrections change: the keys, field, old and new value as text,
    who made the correction and when."""
    hit = _with_correction(rows, corrections, target, "inner").withColumn("_row", F.struct(*CORRECTABLE_COLUMNS))
    return hit.select(*keys, F.explode(changed_fields("_row", "_values", CORRECTABLE_COLUMNS)).alias("_change"),
                      F.col("_values.who").alias("who"), F.col("_values.made_at").alias("made_at")).select(
        "*", "_change.*").drop("_change")


def correction_log(history: DataFrame, entry_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every field that accepted corrections change, in stored history (``database``) and in the first typing
    of the new batch (``newdata``): old and new value as text, who made the correction and when."""
    columns = ["location", "id", "batch_id", "row_no", "field", "old_value", "new_value", "who", "made_at"]
    stored = corrected_fields(history, corrections, "history", F.lit("database").alias("location"), "id", *LINE_KEY)
    new = corrected_fields(copy_lines(entry_rows, 1), corrections, "batch", F.lit("newdata").alias("location"),
                           F.lit(None).cast("long").alias("id"), *LINE_KEY)
    return stored.select(columns).unionByName(new.select(columns))


def correction_report(rows: DataFrame, corrections: DataFrame, target: str = "history") -> DataFrame:
    """Corrections that change nothing: 'conflicting' when their key is corrected more than
    once, 'no match' when no row carries their key."""
    targeted = _targeted(corrections, target)
    counts = (targeted.groupBy(*CORRECTION_KEY).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"_c_{k}") for k in CORRECTION_KEY], "_n"))
    keys = (rows.select(*CORRECTION_KEY).distinct()
            .select(*[F.col(k).alias(f"_r_{k}") for k in CORRECTION_KEY], F.lit(True).alias("_found")))

    def match(prefix: str):
        return reduce(lambda a, b: a & b,
                      [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in CORRECTION_KEY])

    joined = targeted.join(counts, match("_c_"), "left").join(keys, match("_r_"), "left")
    reason = (F.when(F.col("_n") > 1, "conflicting")
              .when(F.col("_found").isNull(), "no match"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*corrections.columns, "reason"))



# Plain-SQL statement of what the corrected history holds.
CAPTURE_CORRECTIONS_SQL = """
WITH c AS (SELECT * FROM corrections WHERE lower(trim(target)) = 'history'),
k AS (
  SELECT dy, mo, yr, period, plot, stake, count(*) AS n,
         first(species) AS species, first(sex) AS sex, first(age) AS age, first(reprod) AS reprod, first(testes) AS testes, first(vagina) AS vagina, first(pregnant) AS pregnant, first(nipples) AS nipples, first(lactation) AS lactation, first(hfl) AS hfl, first(wgt) AS wgt, first(tag) AS tag, first(note2) AS note2, first(ltag) AS ltag, first(note3) AS note3, first(note4) AS note4, first(note5) AS note5
  FROM c GROUP BY dy, mo, yr, period, plot, stake)
SELECT h.id, h.mo, h.dy, h.yr, h.period, h.plot, h.note1, h.stake, CASE WHEN k.n IS NOT NULL THEN k.species ELSE h.species END AS species, CASE WHEN k.n IS NOT NULL THEN k.sex ELSE h.sex END AS sex, CASE WHEN k.n IS NOT NULL THEN k.age ELSE h.age END AS age, CASE WHEN k.n IS NOT NULL THEN k.reprod ELSE h.reprod END AS reprod, CASE WHEN k.n IS NOT NULL THEN k.testes ELSE h.testes END AS testes, CASE WHEN k.n IS NOT NULL THEN k.vagina ELSE h.vagina END AS vagina, CASE WHEN k.n IS NOT NULL THEN k.pregnant ELSE h.pregnant END AS pregnant, CASE WHEN k.n IS NOT NULL THEN k.nipples ELSE h.nipples END AS nipples, CASE WHEN k.n IS NOT NULL THEN k.lactation ELSE h.lactation END AS lactation, CASE WHEN k.n IS NOT NULL THEN k.hfl ELSE h.hfl END AS hfl, CASE WHEN k.n IS NOT NULL THEN k.wgt ELSE h.wgt END AS wgt, CASE WHEN k.n IS NOT NULL THEN k.tag ELSE h.tag END AS tag, CASE WHEN k.n IS NOT NULL THEN k.note2 ELSE h.note2 END AS note2, CASE WHEN k.n IS NOT NULL THEN k.ltag ELSE h.ltag END AS ltag, CASE WHEN k.n IS NOT NULL THEN k.note3 ELSE h.note3 END AS note3, h.prevrt, h.prevlet, h.nestdir, h.neststk, CASE WHEN k.n IS NOT NULL THEN k.note4 ELSE h.note4 END AS note4, CASE WHEN k.n IS NOT NULL THEN k.note5 ELSE h.note5 END AS note5, h.batch_id, h.row_no
FROM capture_history h LEFT JOIN k ON h.dy IS NOT DISTINCT FROM k.dy AND h.mo IS NOT DISTINCT FROM k.mo AND h.yr IS NOT DISTINCT FROM k.yr AND h.period IS NOT DISTINCT FROM k.period AND h.plot IS NOT DISTINCT FROM k.plot AND h.stake IS NOT DISTINCT FROM k.stake AND k.n = 1
"""

_CHANGED_FIELDS = " UNION ALL ".join(f"""
SELECT location, id, batch_id, row_no, '{c}' AS field, CAST(r.{c} AS VARCHAR) AS old_value,
       CAST(v.{c} AS VARCHAR) AS new_value, v.who, v.made_at
FROM r JOIN v ON r.target = v.target AND r.dy IS NOT DISTINCT FROM v.dy AND r.mo IS NOT DISTINCT FROM v.mo
  AND r.yr IS NOT DISTINCT FROM v.yr AND r.period IS NOT DISTINCT FROM v.period
  AND r.plot IS NOT DISTINCT FROM v.plot AND r.stake IS NOT DISTINCT FROM v.stake
WHERE r.{c} IS DISTINCT FROM v.{c}""" for c in CORRECTABLE_COLUMNS)

CORRECTION_LOG_SQL = f"""
WITH v AS (
  SELECT * REPLACE (lower(trim(target)) AS target) FROM corrections
  QUALIFY count(*) OVER (PARTITION BY lower(trim(target)), dy, mo, yr, period, plot, stake) = 1),
r AS (
  SELECT 'history' AS target, 'database' AS location, * FROM capture_history
  UNION ALL BY NAME
  SELECT 'batch' AS target, 'newdata' AS location, * EXCLUDE (copy) FROM capture_entries WHERE copy = 1)
{_CHANGED_FIELDS}
"""
