"""Suggestions for tags that recent history does not know: likely mistypings (four of six
positions agree), likely misreadings (B/8 and D/0 confused), lookups of an unreadable ear
through the readable one, and the propagation of replaced ear tags into history.

Suspects come from the new batch and are few; candidates come from recent history and are
many. Every join filters the candidate side map-side against a size-checked broadcast of
the suspects' join keys before anything is shuffled, and the similarity join is an
equi-join on masked keys rather than a comparison of all pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import (
    TAG_LENGTH,
    clean_code,
    fits_pattern,
    fold_confusables,
    is_star,
    matching_positions,
)
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.operators.checks import EAR_COLUMNS
from fieldledger.sqltext import BATCH as BATCH_SQL
from fieldledger.sqltext import RECENT_CLEAN as RECENT_CLEAN_SQL
from fieldledger.sqltext import clean as clean_sql

MIN_MATCHING_POSITIONS = 4

# The 15 ways to pick the two positions that may differ between two six-character tags.
_FREE_PAIRS = list(combinations(range(1, TAG_LENGTH + 1), TAG_LENGTH - MIN_MATCHING_POSITIONS))


def ear_tags(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stack the two ears: (ear, tag, *extra) with non-NULL tags."""
    extra = extra or []
    parts = [df.select(F.lit(ear).alias("ear"), F.col(col).alias("tag"), *extra)
             for ear, (col, _) in EAR_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).filter(F.col("tag").isNotNull())


def suspects_and_candidates(batch: DataFrame, recent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ear, tag) of batch tags unseen in recent history, and of all recent tags."""
    # Distinct tags are far fewer than captures; keeping them once spares every later join a
    # scan of recent history.
    candidates = materialize(ear_tags(recent).distinct())
    batch_tags = materialize(ear_tags(batch).distinct())
    seen = candidates.join(bounded_broadcast(batch_tags), ["ear", "tag"], "left_semi")
    suspects = materialize(batch_tags.join(seen, ["ear", "tag"], "left_anti"))
    return suspects, candidates


def _masked_keys(tag: Column) -> Column:
    """The 15 masked forms of a six-character tag: the four kept positions, keyed by which
    two positions were dropped. Two tags agree in at least four positions exactly when they
    share one of these keys."""
    keys = []
    for i, j in _FREE_PAIRS:
        kept = [F.substring(tag, p, 1) for p in range(1, TAG_LENGTH + 1) if p not in (i, j)]
        keys.append(F.concat(F.lit(f"{i}{j}:"), *kept))
    return F.array(*keys)


def similar_tags(suspects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Known tags agreeing with an unseen tag in at least four of six positions."""
    def explode(df: DataFrame, name: str) -> DataFrame:
        six = df.filter(F.length("tag") == TAG_LENGTH)
        return six.select("ear", F.col("tag").alias(name), F.explode(_masked_keys(F.col("tag"))).alias("_key"))

    s = explode(suspects, "suspect")
    keys = bounded_broadcast(s.select("ear", "_key").distinct())
    c = explode(candidates, "candidate").join(keys, ["ear", "_key"], "left_semi")
    # Tags that differ in fewer than two positions share several keys. A pair counts under the first: there, a
    # dropped position in which the tags agree is as far to the left as it can be.
    first = F.lit(True)
    for place, leftmost in ((1, "1"), (2, "2")):
        dropped = F.substring("_key", place, 1)
        at = dropped.cast("int")
        first &= (dropped == leftmost) | (F.substring(F.col("suspect"), at, F.lit(1)) != F.substring(F.col("candidate"), at, F.lit(1)))
    pairs = s.join(c, ["ear", "_key"]).filter(first).select("ear", "suspect", "candidate")
    return pairs.withColumn("score", matching_positions("suspect", "candidate"))


def confusable_tags(suspects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Known tags equal to an unseen tag once every B is read as 8 and every D as 0."""
    s = suspects.select("ear", F.col("tag").alias("suspect"), fold_confusables("tag").alias("_fold"))
    keys = bounded_broadcast(s.select("ear", "_fold").distinct())
    c = (candidates.select("ear", F.col("tag").alias("candidate"), fold_confusables("tag").alias("_fold"))
         .join(keys, ["ear", "_fold"], "left_semi"))
    return s.join(c, ["ear", "_fold"]).select("ear", "suspect", "candidate")


def suggestion_pairs(suspects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (ear, suspect, candidate) suggested by either rule."""
    return (similar_tags(suspects, candidates).select("ear", "suspect", "candidate")
            .unionByName(confusable_tags(suspects, candidates)).distinct())


def candidate_history(pairs: DataFrame, recent: DataFrame) -> DataFrame:
    """Every recent capture of each suggested tag, ordered by ear, suspect, candidate, id."""
    pairs = materialize(pairs)
    captures = ear_tags(recent, [F.col("id").alias("hist_id"), "period", "plot", "stake",
                                 "species", "sex"])
    wanted = bounded_broadcast(pairs.select("ear", F.col("candidate").alias("tag")).distinct())
    captures = captures.join(wanted, ["ear", "tag"], "left_semi")
    return (pairs.join(captures, (pairs["ear"] == captures["ear"]) & (pairs["candidate"] == captures["tag"]))
            .select(pairs["ear"], "suspect", "candidate", "hist_id", "period", "plot", "stake",
                    "species", "sex")
            .orderBy("ear", "suspect", "candidate", "hist_id"))


def obscured_lines(batch: DataFrame) -> DataFrame:
    """Two-tagged batch lines with exactly one unreadable ear: (batch_id, row_no, ear,
    unreadable, readable)."""
    rx = F.col("tag").contains("X")
    lx = F.col("ltag").contains("X")
    both = batch.filter(F.col("tag").isNotNull() & F.col("ltag").isNotNull() & (rx != lx))
    return both.select("batch_id", "row_no",
                       F.when(rx, "right").otherwise("left").alias("ear"),
                       F.when(rx, F.col("tag")).otherwise(F.col("ltag")).alias("unreadable"),
                       F.when(rx, F.col("ltag")).otherwise(F.col("tag")).alias("readable"))


def obscured_tag_candidates(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """For each unreadable ear, the distinct tags recent history recorded on that ear next
    to the line's readable tag, and whether each fits the readable characters."""
    lines = obscured_lines(batch)
    pairs = (recent.select(F.lit("right").alias("ear"), F.col("ltag").alias("readable"),
                           F.col("tag").alias("candidate"))
             .unionByName(recent.select(F.lit("left").alias("ear"), F.col("tag").alias("readable"),
                                        F.col("ltag").alias("candidate")))
             .filter(F.col("readable").isNotNull() & F.col("candidate").isNotNull()))
    keys = bounded_broadcast(lines.select("ear", "readable").distinct())
    pairs = pairs.join(keys, ["ear", "readable"], "left_semi").distinct()
    return (lines.join(pairs, ["ear", "readable"])
            .select("batch_id", "row_no", "ear", "unreadable", "candidate",
                    fits_pattern("unreadable", "candidate").alias("fits")))


def repair_obscured_tags(batch: DataFrame, recent: DataFrame,
                         decisions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(repaired, unrepaired): every batch line with its tags after replacing an unreadable
    tag, and the qualifying lines left as they were with their number of fitting candidates.

    A person's decision (``decisions``: batch_id, row_no, ear, tag) sets the unreadable ear
    directly; otherwise the tag is replaced when exactly one candidate from history fits its
    readable characters.
    """
    fitting = (obscured_tag_candidates(batch, recent).filter("fits")
               .groupBy("batch_id", "row_no")
               .agg(F.count(F.lit(1)).alias("n_fitting"), F.first("candidate").alias("_only")))
    lines = obscured_lines(batch).join(fitting, ["batch_id", "row_no"], "left") \
        .withColumn("n_fitting", F.coalesce(F.col("n_fitting"), F.lit(0)).cast("long"))
    if decisions is not None:
        chosen = decisions.select("batch_id", "row_no", F.lower(F.trim("ear")).alias("ear"),
                                  F.upper(F.trim("tag")).alias("_chosen"))
        lines = lines.join(chosen, ["batch_id", "row_no", "ear"], "left")
    else:
        lines = lines.withColumn("_chosen", F.lit(None).cast("string"))
    lines = lines.withColumn("_new", F.coalesce(F.col("_chosen"),
                                                F.when(F.col("n_fitting") == 1, F.col("_only"))))
    fix = lines.filter(F.col("_new").isNotNull()).select("batch_id", "row_no", "ear", "_new")
    out = batch.select("batch_id", "row_no", "tag", "ltag").join(fix, ["batch_id", "row_no"], "left")
    repaired = out.select(
        "batch_id", "row_no",
        F.when(F.col("ear") == "right", F.col("_new")).otherwise(F.col("tag")).alias("tag"),
        F.when(F.col("ear") == "left", F.col("_new")).otherwise(F.col("ltag")).alias("ltag"),
        F.col("ear").alias("repaired"))
    unrepaired = lines.filter(F.col("_new").isNull()).select(
        "batch_id", "row_no", "ear", "unreadable", "n_fitting")
    return repaired, unrepaired


def tag_changes(batch: DataFrame) -> DataFrame:
    """(ear, anchor, new_tag) of two-tagged batch lines with exactly one starred ear: the
    starred ear got ``new_tag`` and the other ear, ``anchor``, identifies the animal."""
    two = batch.filter(F.col("tag").isNotNull() & F.col("ltag").isNotNull()
                       & (is_star("note2") != is_star("note3")))
    return two.select(
        F.when(is_star("note2"), "right").otherwise("left").alias("ear"),
        F.when(is_star("note2"), F.col("ltag")).otherwise(F.col("tag")).alias("anchor"),
        F.when(is_star("note2"), F.col("tag")).otherwise(F.col("ltag")).alias("new_tag"),
    ).distinct()


def conflicting_anchors(changes: DataFrame) -> DataFrame:
    """Anchors that map to two or more different new tags of one ear; they change nothing.
    One row per anchor and new tag, with the number of new tags of the anchor."""
    counts = (changes.groupBy("ear", "anchor").agg(F.count(F.lit(1)).alias("n_new_tags"))
              .filter(F.col("n_new_tags") > 1))
    return changes.join(counts, ["ear", "anchor"]).select("ear", "anchor", "new_tag", "n_new_tags")


def propagate_tag_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """History rows rewritten by replaced ear tags: id, tag, ltag, prevrt, prevlet after.

    A changed right tag is found through the left tag (and vice versa); the row takes the
    new tag and keeps its old one as the previous tag.
    """
    ok = changes.join(conflicting_anchors(changes).select("ear", "anchor"), ["ear", "anchor"], "left_anti")
    right = bounded_broadcast(ok.filter(F.col("ear") == "right")
                              .select(F.col("anchor").alias("_ra"), F.col("new_tag").alias("_rn")))
    left = bounded_broadcast(ok.filter(F.col("ear") == "left")
                             .select(F.col("anchor").alias("_la"), F.col("new_tag").alias("_ln")))
    h = history.select("id", "tag", "ltag", "prevrt", "prevlet",
                       clean_code("tag").alias("_t"), clean_code("ltag").alias("_l"))
    h = h.join(right, h["_l"] == right["_ra"], "left").join(left, h["_t"] == left["_la"], "left")
    r_hit = F.col("_rn").isNotNull() & ~F.col("_t").eqNullSafe(F.col("_rn"))
    l_hit = F.col("_ln").isNotNull() & ~F.col("_l").eqNullSafe(F.col("_ln"))
    return (h.filter(r_hit | l_hit)
            .select("id",
                    F.when(r_hit, F.col("_rn")).otherwise(F.col("tag")).alias("tag"),
                    F.when(l_hit, F.col("_ln")).otherwise(F.col("ltag")).alias("ltag"),
                    F.when(r_hit, F.col("_t")).otherwise(F.col("prevrt")).alias("prevrt"),
                    F.when(l_hit, F.col("_l")).otherwise(F.col("prevlet")).alias("prevlet")))


# Plain-SQL statements (brute force over all suspect and candidate pairs) of what the
# suggestion queries return.
_SETS = f"""
b AS {BATCH_SQL},
r AS {RECENT_CLEAN_SQL},
bt AS (SELECT 'right' AS ear, tag FROM b WHERE tag IS NOT NULL
       UNION SELECT 'left' AS ear, ltag AS tag FROM b WHERE ltag IS NOT NULL),
rt AS (SELECT 'right' AS ear, tag FROM r WHERE tag IS NOT NULL
       UNION SELECT 'left' AS ear, ltag AS tag FROM r WHERE ltag IS NOT NULL),
sus AS (SELECT * FROM bt EXCEPT SELECT * FROM rt)
"""

_SCORE = " + ".join(
    f"CAST(substr(s.tag, {i}, 1) = substr(c.tag, {i}, 1) AS INTEGER)" for i in range(1, 7))

_SIMILAR = f"""
similar_pairs AS (
  SELECT * FROM (
    SELECT s.ear, s.tag AS suspect, c.tag AS candidate, CAST({_SCORE} AS INTEGER) AS score
    FROM sus s JOIN rt c ON s.ear = c.ear AND length(s.tag) = 6 AND length(c.tag) = 6)
  WHERE score >= 4),
confusable AS (
  SELECT s.ear, s.tag AS suspect, c.tag AS candidate
  FROM sus s JOIN rt c
    ON s.ear = c.ear AND translate(s.tag, 'BD', '80') = translate(c.tag, 'BD', '80'))
"""

SIMILAR_TAGS_SQL = f"WITH {_SETS}, {_SIMILAR} SELECT * FROM similar_pairs"

CONFUSABLE_TAGS_SQL = f"WITH {_SETS}, {_SIMILAR} SELECT * FROM confusable"

CANDIDATE_HISTORY_SQL = f"""
WITH {_SETS}, {_SIMILAR},
pairs AS (SELECT ear, suspect, candidate FROM similar_pairs UNION SELECT * FROM confusable),
caps AS (SELECT 'right' AS ear, tag, id, period, plot, stake, species, sex FROM r WHERE tag IS NOT NULL
         UNION ALL
         SELECT 'left' AS ear, ltag AS tag, id, period, plot, stake, species, sex FROM r WHERE ltag IS NOT NULL)
SELECT p.ear, p.suspect, p.candidate, c.id AS hist_id, c.period, c.plot, c.stake, c.species, c.sex
FROM pairs p JOIN caps c ON c.ear = p.ear AND c.tag = p.candidate
ORDER BY p.ear, p.suspect, p.candidate, hist_id
"""

_OBSCURED = f"""
b AS {BATCH_SQL},
r AS {RECENT_CLEAN_SQL},
lines AS (
  SELECT batch_id, row_no,
         CASE WHEN tag LIKE '%X%' THEN 'right' ELSE 'left' END AS ear,
         CASE WHEN tag LIKE '%X%' THEN tag ELSE ltag END AS unreadable,
         CASE WHEN tag LIKE '%X%' THEN ltag ELSE tag END AS readable
  FROM b WHERE tag IS NOT NULL AND ltag IS NOT NULL AND (tag LIKE '%X%') <> (ltag LIKE '%X%')),
pairs AS (
  SELECT DISTINCT 'right' AS ear, ltag AS readable, tag AS candidate FROM r
  WHERE ltag IS NOT NULL AND tag IS NOT NULL
  UNION
  SELECT DISTINCT 'left' AS ear, tag AS readable, ltag AS candidate FROM r
  WHERE ltag IS NOT NULL AND tag IS NOT NULL),
cands AS (
  SELECT l.batch_id, l.row_no, l.ear, l.unreadable, p.candidate,
         length(l.unreadable) = length(p.candidate)
         AND regexp_full_match(p.candidate, replace(l.unreadable, 'X', '.')) AS fits
  FROM lines l JOIN pairs p ON p.ear = l.ear AND p.readable = l.readable)
"""

OBSCURED_TAG_CANDIDATES_SQL = f"WITH {_OBSCURED} SELECT * FROM cands"

OBSCURED_TAG_REPAIR_SQL = f"""
WITH {_OBSCURED},
one AS (
  SELECT batch_id, row_no, ear, min(candidate) AS candidate FROM cands WHERE fits
  GROUP BY batch_id, row_no, ear HAVING count(*) = 1)
SELECT b.batch_id, b.row_no,
       CASE WHEN one.ear = 'right' THEN one.candidate ELSE b.tag END AS tag,
       CASE WHEN one.ear = 'left' THEN one.candidate ELSE b.ltag END AS ltag,
       one.ear AS repaired
FROM b LEFT JOIN one USING (batch_id, row_no)
"""

_CLEAN_TAG = clean_sql("tag")
_CLEAN_LTAG = clean_sql("ltag")

TAG_CHANGE_PROPAGATION_SQL = f"""
WITH b AS {BATCH_SQL},
ch AS (
  SELECT DISTINCT
         CASE WHEN note2 = '*' THEN 'right' ELSE 'left' END AS ear,
         CASE WHEN note2 = '*' THEN ltag ELSE tag END AS anchor,
         CASE WHEN note2 = '*' THEN tag ELSE ltag END AS new_tag
  FROM b
  WHERE tag IS NOT NULL AND ltag IS NOT NULL
    AND (coalesce(note2 = '*', false) <> coalesce(note3 = '*', false))),
ok AS (SELECT ear, anchor, min(new_tag) AS new_tag FROM ch GROUP BY ear, anchor HAVING count(*) = 1),
h AS (SELECT id, tag, ltag, prevrt, prevlet, {_CLEAN_TAG} AS t, {_CLEAN_LTAG} AS l FROM capture_history),
j AS (
  SELECT h.*, r.new_tag AS rn, lf.new_tag AS ln,
         r.new_tag IS NOT NULL AND h.t IS DISTINCT FROM r.new_tag AS r_hit,
         lf.new_tag IS NOT NULL AND h.l IS DISTINCT FROM lf.new_tag AS l_hit
  FROM h
  LEFT JOIN (SELECT * FROM ok WHERE ear = 'right') r ON h.l = r.anchor
  LEFT JOIN (SELECT * FROM ok WHERE ear = 'left') lf ON h.t = lf.anchor)
SELECT id,
       CASE WHEN r_hit THEN rn ELSE tag END AS tag,
       CASE WHEN l_hit THEN ln ELSE ltag END AS ltag,
       CASE WHEN r_hit THEN t ELSE prevrt END AS prevrt,
       CASE WHEN l_hit THEN l ELSE prevlet END AS prevlet
FROM j WHERE r_hit OR l_hit
"""
