"""Checks of a new batch of captures against recent history.

The batch is the first typing of the datasheets; recent history is the last 60 census
periods of stored captures. Both sides compare cleaned codes (trimmed, upper-cased, blank
made NULL), and untagged lines never join.

History is large and the batch small, so each check first reduces history to the tags the
batch mentions with a size-checked broadcast of the batch's tag set: the history side is
filtered map-side and never shuffled in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code, clean_codes, is_star, unreadable_count
from fieldledger.operators.common import bounded_broadcast, copy_lines
from fieldledger.operators.history import recent_history
from fieldledger.schemas import LINE_KEY, RECENT_PERIODS
from fieldledger.sqltext import BATCH as BATCH_SQL
from fieldledger.sqltext import RECENT as RECENT_SQL
from fieldledger.sqltext import RECENT_CLEAN as RECENT_CLEAN_SQL

CHECKED_CODES = ["species", "sex", "tag", "ltag", "note2", "note3"]
LINE_VIEW = [*LINE_KEY, "period", "plot", "stake", "species", "sex", "tag", "note2", "ltag", "note3"]

EAR_COLUMNS = {"right": ("tag", "note2"), "left": ("ltag", "note3")}


def new_batch(entries: DataFrame) -> DataFrame:
    """Copy-1 lines of the datasheets with the checked codes cleaned."""
    return clean_codes(copy_lines(entries, 1), CHECKED_CODES)


def recent_window(history: DataFrame, periods: int = RECENT_PERIODS) -> DataFrame:
    """Recent history with the checked codes cleaned."""
    return clean_codes(recent_history(history, periods), CHECKED_CODES)


def _tags_seen(recent: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` in recent history that the batch also holds."""
    wanted = bounded_broadcast(batch.select(column).filter(F.col(column).isNotNull()).distinct())
    return (recent.select(column).filter(F.col(column).isNotNull())
            .join(wanted, column, "left_semi").distinct())


def recaptures(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """Batch lines whose right tag occurs in recent history, once per matching history row."""
    lines = batch.filter(F.col("tag").isNotNull()).select(*LINE_VIEW)
    tags = bounded_broadcast(lines.select("tag").distinct())
    hits = (recent.filter(F.col("tag").isNotNull()).select("tag", F.col("id").alias("hist_id"))
            .join(tags, "tag", "left_semi"))
    return lines.join(hits, "tag", "inner").select(*LINE_VIEW, "hist_id")


def false_new_tags(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """Starred (new) right tags that recent history already knows; one row per line."""
    starred = batch.filter(F.col("tag").isNotNull() & is_star("note2"))
    return starred.join(_tags_seen(recent, starred, "tag"), "tag", "left_semi").select(*LINE_VIEW)


def unseen_tags(batch: DataFrame, recent: DataFrame, ear: str = "right") -> DataFrame:
    """Lines whose tag of one ear occurs among no recent tags of that same ear."""
    column, _ = EAR_COLUMNS[ear]
    lines = batch.filter(F.col(column).isNotNull())
    return lines.join(_tags_seen(recent, lines, column), column, "left_anti").select(*LINE_VIEW)


def unmarked_new_tags(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """Unseen tags without the new-tag asterisk, one row per line and ear."""
    parts = []
    for ear, (_, note) in EAR_COLUMNS.items():
        unseen = unseen_tags(batch, recent, ear).filter(~is_star(note))
        parts.append(unseen.select(F.lit(ear).alias("ear"), *LINE_VIEW))
    return parts[0].unionByName(parts[1])


def identity_conflicts(batch: DataFrame, recent: DataFrame) -> DataFrame:
    """Pairs of a recent capture and a batch line with the same right tag but a different
    species or sex; a NULL on either side is no conflict."""
    lines = batch.filter(F.col("tag").isNotNull()).select(
        "tag", "batch_id", "row_no", F.col("plot").alias("new_plot"),
        F.col("species").alias("new_species"), F.col("sex").alias("new_sex"))
    tags = bounded_broadcast(lines.select("tag").distinct())
    old = (recent.filter(F.col("tag").isNotNull())
           .select("tag", F.col("id").alias("hist_id"), F.col("period").alias("old_period"),
                   F.col("plot").alias("old_plot"), F.col("species").alias("old_species"),
                   F.col("sex").alias("old_sex"))
           .join(tags, "tag", "left_semi"))
    differs = ((F.col("old_species") != F.col("new_species"))
               | (F.col("old_sex") != F.col("new_sex")))
    return (old.join(lines, "tag", "inner").filter(F.coalesce(differs, F.lit(False)))
            .select("hist_id", "old_period", "old_plot", "new_plot", "old_species",
                    "new_species", "old_sex", "new_sex", "tag", "batch_id", "row_no"))


def changed_tags(batch: DataFrame) -> DataFrame:
    """Two-tagged lines where exactly one ear carries the new-tag asterisk (null-safe)."""
    return (batch.filter(F.col("ltag").isNotNull() & ~F.col("note2").eqNullSafe(F.col("note3")))
            .select(*LINE_VIEW))


def obscured_tags(batch: DataFrame) -> DataFrame:
    """Two-tagged lines with an unreadable character (X) in a tag; the right ear is
    reported first, with the number of X in that ear's tag."""
    right_x = F.coalesce(F.col("tag").contains("X"), F.lit(False))
    left_x = F.coalesce(F.col("ltag").contains("X"), F.lit(False))
    return (batch.filter(F.col("ltag").isNotNull() & (right_x | left_x))
            .select(F.when(right_x, "right").otherwise("left").alias("ear"),
                    F.when(right_x, unreadable_count("tag")).otherwise(unreadable_count("ltag"))
                    .alias("x_count"),
                    *LINE_VIEW))


def known_tags(recent: DataFrame) -> DataFrame:
    """Distinct cleaned tags of each ear in recent history."""
    parts = [recent.select(F.lit(ear).alias("ear"), F.col(col).alias("tag"))
             for ear, (col, _) in EAR_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).filter(F.col("tag").isNotNull()).distinct()


def search_tags(recent_raw: DataFrame, fragment: str = "7K") -> DataFrame:
    """Recent rows whose right or left tag contains a typed fragment, ignoring case and
    surrounding blanks. Returns stored values."""
    frag = fragment.strip().upper()
    tag = F.upper(F.trim(F.col("tag")))
    ltag = F.upper(F.trim(F.col("ltag")))
    hit = ((tag != "") & tag.contains(frag)) | ((ltag != "") & ltag.contains(frag))
    return (recent_raw.filter(F.coalesce(hit, F.lit(False)))
            .select("id", "period", "plot", "stake", "species", "sex", "tag", "ltag"))



def trap_conflicts(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures that cannot all be true: different tags in one trap on one date (``trap``), or one tag in
    different traps on one date (``animal``).

    Stored captures (``database``) and the first typing of new datasheets (``newdata``) are checked together.
    Captures without tag, date, plot or stake are left out. Groups are found from their smallest and largest
    values, so a group of any size costs one row per task.
    """
    columns = ["id", *LINE_KEY, "yr", "mo", "dy", "plot", "stake", "tag"]
    new = copy_lines(entries, 1).withColumn("id", F.lit(None).cast("long"))
    captures = (history.select(F.lit("database").alias("location"), *columns)
                .union(new.select(F.lit("newdata").alias("location"), *columns))
                .withColumn("tag", clean_code("tag")).dropna(subset=columns[3:]))

    def conflicting(problem: str, keys: list[str], value: Column) -> DataFrame:
        groups = captures.groupBy(*keys).agg(F.min(value).alias("_least"), F.max(value).alias("_most"))
        return (captures.join(groups.filter("_least <> _most").select(*keys), keys, "left_semi")
                .select("location", "id", *LINE_KEY, F.lit(problem).alias("problem"), *columns[3:]))

    return conflicting("trap", ["yr", "mo", "dy", "plot", "stake"], F.col("tag")).union(
        conflicting("animal", ["tag", "yr", "mo", "dy"], F.struct("plot", "stake")))


# Plain-SQL statements of what the checks return.
_B = BATCH_SQL
_R = RECENT_CLEAN_SQL
_RECENT = RECENT_SQL
_LINE = "b.batch_id, b.row_no, b.period, b.plot, b.stake, b.species, b.sex, b.tag, b.note2, b.ltag, b.note3"

RECAPTURES_SQL = f"""
SELECT {_LINE}, r.id AS hist_id
FROM {_B} b JOIN {_R} r ON b.tag = r.tag
"""

FALSE_NEW_TAGS_SQL = f"""
SELECT {_LINE} FROM {_B} b
WHERE b.tag IS NOT NULL AND b.note2 = '*' AND b.tag IN (SELECT tag FROM {_R} r WHERE tag IS NOT NULL)
"""

UNSEEN_RIGHT_TAGS_SQL = f"""
SELECT {_LINE} FROM {_B} b
WHERE b.tag IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_R} r WHERE r.tag = b.tag)
"""

UNSEEN_LEFT_TAGS_SQL = f"""
SELECT {_LINE} FROM {_B} b
WHERE b.ltag IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_R} r WHERE r.ltag = b.ltag)
"""

UNMARKED_NEW_TAGS_SQL = f"""
SELECT 'right' AS ear, {_LINE} FROM {_B} b
WHERE b.tag IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_R} r WHERE r.tag = b.tag)
  AND b.note2 IS DISTINCT FROM '*'
UNION ALL
SELECT 'left' AS ear, {_LINE} FROM {_B} b
WHERE b.ltag IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_R} r WHERE r.ltag = b.ltag)
  AND b.note3 IS DISTINCT FROM '*'
"""

IDENTITY_CONFLICTS_SQL = f"""
SELECT r.id AS hist_id, r.period AS old_period, r.plot AS old_plot, b.plot AS new_plot,
       r.species AS old_species, b.species AS new_species, r.sex AS old_sex, b.sex AS new_sex,
       b.tag, b.batch_id, b.row_no
FROM {_R} r JOIN {_B} b ON r.tag = b.tag
WHERE coalesce(r.species <> b.species, false) OR coalesce(r.sex <> b.sex, false)
"""

CHANGED_TAGS_SQL = f"""
SELECT {_LINE} FROM {_B} b
WHERE b.ltag IS NOT NULL AND b.note2 IS DISTINCT FROM b.note3
"""

OBSCURED_TAGS_SQL = f"""
SELECT CASE WHEN b.tag LIKE '%X%' THEN 'right' ELSE 'left' END AS ear,
       CAST(CASE WHEN b.tag LIKE '%X%' THEN length(b.tag) - length(replace(b.tag, 'X', ''))
            ELSE length(b.ltag) - length(replace(b.ltag, 'X', '')) END AS INTEGER) AS x_count,
       {_LINE}
FROM {_B} b
WHERE b.ltag IS NOT NULL AND (coalesce(b.tag LIKE '%X%', false) OR b.ltag LIKE '%X%')
"""

KNOWN_TAGS_SQL = f"""
SELECT DISTINCT 'right' AS ear, tag FROM {_R} r WHERE tag IS NOT NULL
UNION
SELECT DISTINCT 'left' AS ear, ltag AS tag FROM {_R} r WHERE ltag IS NOT NULL
"""

TAG_SEARCH_SQL = f"""
SELECT id, period, plot, stake, species, sex, tag, ltag
FROM {_RECENT} r
WHERE contains(upper(trim(tag)), '7K') OR contains(upper(trim(ltag)), '7K')
"""

TRAP_CONFLICTS_SQL = """
WITH c AS (
  SELECT location, id, batch_id, row_no, yr, mo, dy, plot, stake, t AS tag
  FROM (SELECT *, nullif(upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), '') AS t
        FROM (SELECT 'database' AS location, id, batch_id, row_no, yr, mo, dy, plot, stake, tag FROM capture_history
              UNION ALL
              SELECT 'newdata', NULL, batch_id, row_no, yr, mo, dy, plot, stake, tag FROM capture_entries WHERE copy = 1))
  WHERE yr IS NOT NULL AND mo IS NOT NULL AND dy IS NOT NULL AND plot IS NOT NULL AND stake IS NOT NULL AND t IS NOT NULL)
SELECT location, id, batch_id, row_no, 'trap' AS problem, yr, mo, dy, plot, stake, tag FROM c
WHERE EXISTS (SELECT 1 FROM c o WHERE o.yr = c.yr AND o.mo = c.mo AND o.dy = c.dy AND o.plot = c.plot
                AND o.stake = c.stake AND o.tag <> c.tag)
UNION ALL
SELECT location, id, batch_id, row_no, 'animal', yr, mo, dy, plot, stake, tag FROM c
WHERE EXISTS (SELECT 1 FROM c o WHERE o.yr = c.yr AND o.mo = c.mo AND o.dy = c.dy AND o.tag = c.tag
                AND (o.plot <> c.plot OR o.stake <> c.stake))
"""
