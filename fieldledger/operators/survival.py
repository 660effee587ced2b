"""Tagged animals followed through the census: intervals between captures and numbers known alive.

An animal is a group of tags linked by shared captures and replacements (see ``animals.tag_lineage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code
from fieldledger.operators.animals import TAG_LINEAGE_SQL, linked_tags
from fieldledger.operators.census import standard_census
from fieldledger.operators.common import materialize


def _by_animal(captures: DataFrame, linked: DataFrame) -> DataFrame:
    """Captures of tagged animals with their ``animal``. Both ears' tags lead to the same one, and a tag
    that is not ``linked`` with others is an animal of its own."""
    worn = F.coalesce(clean_code("tag"), clean_code("ltag"))
    tags = linked.select(F.col("node").alias("_worn"), F.col("label").alias("_label"))
    return (captures.withColumn("_worn", worn).filter("_worn IS NOT NULL").join(tags, "_worn", "left")
            .withColumn("animal", F.coalesce("_label", "_worn")).drop("_worn", "_label"))


def distinct_captures(history: DataFrame) -> DataFrame:
    """Captures of tagged animals, once each: of rows equal in all columns but ``id``, that of the smallest id.

    Columns that are not needed later are compared by a hash of 64 bits among captures of the same tags, plot and
    day, so whole rows need not move. A hash skips missing values; which ones are missing is therefore hashed too.
    """
    kept = ["period", "yr", "mo", "dy", "plot", "tag", "ltag"]
    others = [F.col(c) for c in history.columns if c not in ("id", *kept)]
    content = [c.isNull() for c in others] + others
    return (history.filter("period >= 1").filter(F.coalesce(clean_code("tag"), clean_code("ltag")).isNotNull())
            .groupBy(*kept, F.xxhash64(*content).alias("_content")).agg(F.min("id").alias("id")).drop("_content"))


def recapture_intervals(history: DataFrame) -> DataFrame:
    """Each capture that has an earlier one of the same animal, with the periods between them and both plots.

    Rows equal in all columns but ``id`` are one capture, that of the smallest id. Captures are first put in
    order within a census year, then only the first and last ones of the years across years, so an animal with
    very many captures is spread over tasks.
    """
    order = [F.col(c) for c in ("period", "yr", "mo", "dy", "id")]
    placed = _by_animal(distinct_captures(history), linked_tags(history)).select(
        "animal", "period", "yr", "mo", "dy", "id", "plot", F.floor(F.col("period") / 12).alias("_year"))
    before = F.lag(F.struct("id", "period", "plot"))
    in_year = Window.partitionBy("animal", "_year").orderBy(*order)
    near = placed.withColumns({"_before": before.over(in_year), "_last": F.lead("id").over(in_year).isNull()})
    ends = (near.filter("_before IS NULL OR _last").withColumn("_first", F.col("_before").isNull())
            .withColumn("_before", before.over(Window.partitionBy("animal").orderBy(*order))).filter("_first"))
    return (near.drop("_last").unionByName(ends.drop("_last", "_first")).filter("_before IS NOT NULL")
            .select("id", "animal", F.col("_before.id").alias("prev_id"), "period",
                    F.col("_before.period").alias("prev_period"),
                    (F.col("period") - F.col("_before.period")).alias("gap"), "plot",
                    F.col("_before.plot").alias("prev_plot")))


def known_alive(history: DataFrame) -> DataFrame:
    """Per census period and species, the animals known to be alive and those of them caught.

    An animal is alive from its first to its last captured period. Its species is the one recorded most
    often, the first in the alphabet among equals. Life spans are counted before they are spread over
    periods, so the spread rows depend on the number of periods and species, not of animals.
    """
    seen = materialize(_by_animal(standard_census(history), linked_tags(history))
                       .groupBy("animal", "period", clean_code("species").alias("species"))
                       .agg(F.count(F.lit(1)).alias("n")))
    votes = seen.filter("species IS NOT NULL").groupBy("animal", "species").agg(F.sum("n").alias("n"))
    settled = votes.groupBy("animal").agg(F.min(F.struct(-F.col("n"), "species"))["species"].alias("species"))
    spans = (seen.groupBy("animal").agg(F.min("period").alias("first"), F.max("period").alias("last"))
             .join(settled, "animal", "left").groupBy("species", "first", "last").agg(F.count(F.lit(1)).alias("alive")))
    alive = (spans.select("species", "alive", F.explode(F.sequence("first", "last")).alias("period"))
             .join(seen.select("period").distinct(), "period", "left_semi")
             .select("period", "species", "alive", F.lit(0).cast("long").alias("caught")))
    caught = (seen.select("animal", "period").distinct().join(settled, "animal", "left")
              .select("period", "species", F.lit(0).cast("long").alias("alive"), F.lit(1).cast("long").alias("caught")))
    return (alive.unionByName(caught).groupBy("period", "species")
            .agg(F.sum("alive").alias("alive"), F.sum("caught").alias("caught")))


def tag_loss(history: DataFrame, within: int = 12) -> DataFrame:
    """Per tag cohort, the share of animals that lost or replaced a tag within ``within`` periods.

    An animal's cohort is the period of its first capture. It lost a tag if a later capture up to then names a
    replaced tag, or has no tag in an ear that had one in an earlier period. Only animals caught again in that
    time can show a loss, so the share is taken of them; it is NULL if there are none.
    """
    tags = {"right": clean_code("tag"), "left": clean_code("ltag")}
    captures = history.filter("period >= 1").select(
        "period", "tag", "ltag", *[t.isNotNull().alias(ear) for ear, t in tags.items()],
        (clean_code("prevrt").isNotNull() | clean_code("prevlet").isNotNull()).alias("replaced"))
    # One row per animal and period, however often it was caught.
    seen = materialize(
        _by_animal(captures, linked_tags(history)).groupBy("animal", "period")
        .agg(F.max("replaced").alias("replaced"), *[
            f(ear).alias(f"{ear}_{name}") for ear in tags for f, name in ((F.min, "always"), (F.max, "once"))]))
    animals = seen.groupBy("animal").agg(
        F.min("period").alias("cohort"), *[F.min(F.when(F.col(f"{ear}_once"), F.col("period"))).alias(f"{ear}_from") for ear in tags])
    bare = [~F.col(f"{ear}_always") & F.coalesce(F.col(f"{ear}_from") < F.col("period"), F.lit(False)) for ear in tags]
    examined = F.col("period").between(F.col("cohort") + 1, F.col("cohort") + within)
    lost = examined & (F.col("replaced") | bare[0] | bare[1])
    return (seen.join(animals, "animal").groupBy("cohort", "animal")
            .agg(F.max(examined).alias("examined"), F.max(lost).alias("lost"))
            .groupBy("cohort").agg(F.count(F.lit(1)).alias("animals"), F.count_if("examined").alias("recaptured"),
                                   F.count_if("lost").alias("lost"))
            .withColumn("share", F.try_divide(F.col("lost").cast("double"), F.col("recaptured").cast("double"))))


def survival_estimates(history: DataFrame) -> DataFrame:
    """Jolly-Seber estimates of each species' marked animals alive, population and survival to its next period.

    Animals missed in a period but caught before and after it tell how many were there unseen. ``marked_alive`` is
    marked + caught * missed / caught again, ``population`` caught * marked_alive / marked, and ``survival`` the next
    period's marked_alive / (marked_alive - marked + caught). What would divide by zero is NULL. An animal's species
    is the one recorded most often, the first in the alphabet among equals; animals without one are left out.
    """
    seen = (_by_animal(standard_census(history), linked_tags(history))
            .groupBy("animal", "period", clean_code("species").alias("species"))
            .agg(F.count(F.lit(1)).alias("n")))
    # However often an animal was caught, it has at most one row per period and species by now. So all rows of an
    # animal can meet in one task, and what follows up to its species and life span needs no other shuffle.
    votes = (seen.repartition("animal").withColumn("votes", F.sum("n").over(Window.partitionBy("animal", "species")))
             .groupBy("animal", "period")
             .agg(F.min(F.when(F.col("species").isNotNull(), F.struct(-F.col("votes"), "species"))).alias("top")))
    animal = Window.partitionBy("animal")
    caught = votes.select("period", F.min("top").over(animal)["species"].alias("species"),
                          F.min("period").over(animal).alias("first"), F.max("period").over(animal).alias("last"))
    before, after = F.col("first") < F.col("period"), F.col("last") > F.col("period")
    counts = (caught.filter("species IS NOT NULL").groupBy("species", "period").agg(
        F.count(F.lit(1)).alias("caught"), F.count_if(before).alias("marked"), F.count_if(after).alias("again"),
        F.count_if(before & after).alias("between"), F.count_if(~before).alias("new"), F.count_if(~after).alias("gone"),
        F.count_if(~before & ~after).alias("once")))
    # A species has one row per period here, so these windows stay small whatever the number of captures.
    periods = Window.partitionBy("species").orderBy("period")
    earlier = periods.rowsBetween(Window.unboundedPreceding, -1)
    alive = F.coalesce(F.sum("new").over(earlier), F.lit(0)) - F.sum("gone").over(
        periods.rowsBetween(Window.unboundedPreceding, 0)) + F.col("once")
    missed = (alive - F.col("between")).cast("double")
    found = counts.withColumn("marked_alive", F.col("marked") + F.try_divide(F.col("caught") * missed, F.col("again").cast("double")))
    return found.select(
        "species", "period", "caught", "marked", "marked_alive",
        F.try_divide(F.col("caught") * F.col("marked_alive"), F.col("marked").cast("double")).alias("population"),
        F.lead("period").over(periods).alias("next_period"),
        F.try_divide(F.lead("marked_alive").over(periods), F.col("marked_alive") - F.col("marked") + F.col("caught")).alias("survival"))


# Plain-SQL statements of what the queries return.
_CLEAN = "nullif(upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g')), '')"
_WORN = ("coalesce(nullif(upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), ''), "
         "nullif(upper(regexp_replace(ltag, '^\\s+|\\s+$', '', 'g')), ''))")

RECAPTURE_INTERVALS_SQL = f"""
WITH lineage AS ({TAG_LINEAGE_SQL}),
once AS (SELECT min(id) AS id, * EXCLUDE (id) FROM capture_history WHERE period >= 1 GROUP BY ALL),
c AS (SELECT o.*, l.animal FROM (SELECT *, {_WORN} AS worn FROM once) o JOIN lineage l ON l.tag = o.worn),
p AS (SELECT id, animal, lag(id) OVER w AS prev_id, period, lag(period) OVER w AS prev_period, plot,
             lag(plot) OVER w AS prev_plot
      FROM c WINDOW w AS (PARTITION BY animal ORDER BY period, yr NULLS FIRST, mo NULLS FIRST, dy NULLS FIRST, id))
SELECT id, animal, prev_id, period, prev_period, period - prev_period AS gap, plot, prev_plot
FROM p WHERE prev_id IS NOT NULL
"""

KNOWN_ALIVE_SQL = f"""
WITH lineage AS ({TAG_LINEAGE_SQL}),
c AS (SELECT l.animal, o.period, nullif(upper(regexp_replace(o.species, '^\\s+|\\s+$', '', 'g')), '') AS species
      FROM (SELECT *, {_WORN} AS worn FROM capture_history) o JOIN lineage l ON l.tag = o.worn
      WHERE o.period > 6 AND o.stake > 10 AND o.stake < 78),
v AS (SELECT animal, species, row_number() OVER (PARTITION BY animal ORDER BY count(*) DESC, species) AS place
      FROM c WHERE species IS NOT NULL GROUP BY animal, species),
a AS (SELECT s.*, v.species FROM (SELECT animal, min(period) AS first, max(period) AS last FROM c GROUP BY animal) s
      LEFT JOIN v ON v.animal = s.animal AND v.place = 1)
SELECT p.period, a.species, CAST(count(*) AS BIGINT) AS alive, CAST(count(k.animal) AS BIGINT) AS caught
FROM (SELECT DISTINCT period FROM c) p JOIN a ON p.period BETWEEN a.first AND a.last
LEFT JOIN (SELECT DISTINCT animal, period FROM c) k ON k.animal = a.animal AND k.period = p.period
GROUP BY p.period, a.species
"""

TAG_LOSS_SQL = f"""
WITH lineage AS ({TAG_LINEAGE_SQL}),
c AS (SELECT l.animal, o.* FROM (
        SELECT period, {_WORN} AS worn, {_CLEAN.format("tag")} AS rt, {_CLEAN.format("ltag")} AS lt,
               {_CLEAN.format("prevrt")} AS pr, {_CLEAN.format("prevlet")} AS pl
        FROM capture_history WHERE period >= 1) o JOIN lineage l ON l.tag = o.worn),
a AS (SELECT animal, min(period) AS cohort FROM c GROUP BY animal),
e AS (SELECT c.*, a.cohort,
             pr IS NOT NULL OR pl IS NOT NULL
             OR rt IS NULL AND EXISTS (SELECT 1 FROM c o WHERE o.animal = c.animal AND o.period < c.period AND o.rt IS NOT NULL)
             OR lt IS NULL AND EXISTS (SELECT 1 FROM c o WHERE o.animal = c.animal AND o.period < c.period AND o.lt IS NOT NULL)
             AS lost
      FROM c JOIN a USING (animal) WHERE c.period > a.cohort AND c.period <= a.cohort + 12)
SELECT cohort, CAST(count(*) AS BIGINT) AS animals, CAST(count(e.animal) AS BIGINT) AS recaptured,
       CAST(count(*) FILTER (e.lost) AS BIGINT) AS lost, count(*) FILTER (e.lost) / nullif(count(e.animal), 0)::DOUBLE AS share
FROM a LEFT JOIN (SELECT animal, bool_or(lost) AS lost FROM e GROUP BY animal) e USING (animal)
GROUP BY cohort
"""

SURVIVAL_ESTIMATES_SQL = f"""
WITH lineage AS ({TAG_LINEAGE_SQL}),
c AS (SELECT l.animal, o.period, {_CLEAN.format("o.species")} AS species
      FROM (SELECT *, {_WORN} AS worn FROM capture_history) o JOIN lineage l ON l.tag = o.worn
      WHERE o.period > 6 AND o.stake > 10 AND o.stake < 78),
v AS (SELECT animal, species FROM c WHERE species IS NOT NULL GROUP BY animal, species
      QUALIFY row_number() OVER (PARTITION BY animal ORDER BY count(*) DESC, species) = 1),
k AS (SELECT DISTINCT v.species, c.animal, c.period FROM c JOIN v USING (animal)),
s AS (SELECT species, animal, min(period) AS first, max(period) AS last FROM k GROUP BY species, animal),
n AS (
  SELECT p.species, p.period, count(k.animal) AS caught, count(k.animal) FILTER (s.first < p.period) AS marked,
         count(k.animal) FILTER (s.last > p.period) AS again,
         count(*) FILTER (k.animal IS NULL AND s.first < p.period AND s.last > p.period) AS missed
  FROM (SELECT DISTINCT species, period FROM k) p JOIN s ON s.species = p.species
  LEFT JOIN k ON k.animal = s.animal AND k.period = p.period
  GROUP BY p.species, p.period),
m AS (SELECT *, marked + (caught * missed)::DOUBLE / nullif(again, 0) AS marked_alive FROM n)
SELECT species, period, CAST(caught AS BIGINT) AS caught, CAST(marked AS BIGINT) AS marked, marked_alive,
       caught * marked_alive / nullif(marked, 0) AS population, lead(period) OVER w AS next_period,
       lead(marked_alive) OVER w / nullif(marked_alive - marked + caught, 0) AS survival
FROM m WINDOW w AS (PARTITION BY species ORDER BY period)
"""
