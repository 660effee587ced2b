"""Per-animal views of stored captures: settled species and sex, tag lineage, and
approximate counts and weight quantiles for the yearly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code
from fieldledger.schemas import REPRODUCTIVE_COLUMNS
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.operators.components import connected_components


def resolve_species(history: DataFrame) -> DataFrame:
    """Each tagged animal's species by majority of its captures' votes.

    Votes are first counted per (tag, species), so an animal caught very often is one row
    per code in the shuffle; the winner needs more than half of the votes.
    """
    votes = (history.select(clean_code("tag").alias("tag"), clean_code("species").alias("species"))
             .filter(F.col("tag").isNotNull() & F.col("species").isNotNull())
             .groupBy("tag", "species").agg(F.count(F.lit(1)).alias("_n")))
    return (votes.groupBy("tag")
            .agg(F.sum("_n").alias("n_votes"), F.max("_n").alias("n_top"),
                 F.max_by("species", "_n").alias("_top"))
            .select("tag",
                    F.when(F.col("n_top") * 2 > F.col("n_votes"), F.col("_top")).alias("species"),
                    F.col("n_votes").cast("long"), F.col("n_top").cast("long")))


def resolve_sex(history: DataFrame, majority: bool = True) -> DataFrame:
    """Each tagged animal's sex: the sex seen in a reproductive state wins (two such sexes
    conflict); without that evidence, a majority of more than half of the sex records.
    With ``majority=False`` only reproductive evidence settles a sex."""
    evidence = F.lit(False)
    for c in REPRODUCTIVE_COLUMNS:
        evidence = evidence | clean_code(c).isNotNull()
    records = (history.select(clean_code("tag").alias("tag"), clean_code("sex").alias("sex"),
                              evidence.alias("_ev"))
               .filter(F.col("tag").isNotNull() & F.col("sex").isNotNull())
               .groupBy("tag", "sex")
               .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_ev").alias("_n_ev")))
    per_tag = (records.groupBy("tag")
               .agg(F.count_if(F.col("_n_ev") > 0).alias("_ev_sexes"),
                    F.max_by("sex", "_n_ev").alias("_ev_sex"),
                    F.sum("_n").alias("_total"), F.max("_n").alias("_top_n"),
                    F.max_by("sex", "_n").alias("_top")))
    basis = (F.when(F.col("_ev_sexes") == 1, "reproductive")
             .when(F.col("_ev_sexes") > 1, "conflict")
             .when(F.lit(majority) & (F.col("_top_n") * 2 > F.col("_total")), "majority")
             .otherwise("unresolved"))
    sex = (F.when(F.col("_ev_sexes") == 1, F.col("_ev_sex"))
           .when(F.lit(majority) & (F.col("_ev_sexes") == 0) & (F.col("_top_n") * 2 > F.col("_total")),
                 F.col("_top")))
    return per_tag.select("tag", sex.alias("sex"), basis.alias("basis"))


def _recorded_identity(history: DataFrame) -> DataFrame:
    """Every stored row with its cleaned tag, species and sex as ``_tag``, ``_old_species`` and ``_old_sex``."""
    return history.withColumns({"_tag": clean_code("tag"), "_old_species": clean_code("species"),
                                "_old_sex": clean_code("sex")})


def identity_fixes(history: DataFrame) -> DataFrame:
    """What animals were recorded as and should have been: tag, old_species, old_sex, species and sex, once each.
    A missing value stays missing, and one without a clear answer stays as it is."""
    settled = resolve_species(history).select("tag", F.col("species").alias("_species")).join(
        resolve_sex(history).select("tag", F.col("sex").alias("_sex")), "tag", "full")
    seen = (_recorded_identity(history).filter("_tag IS NOT NULL")
            .select(F.col("_tag").alias("tag"), F.col("_old_species").alias("old_species"),
                    F.col("_old_sex").alias("old_sex")).distinct())
    return (seen.join(settled, "tag").withColumns({
        c: F.when(F.col(f"old_{c}").isNotNull(), F.coalesce(f"_{c}", f"old_{c}")) for c in ("species", "sex")})
        .drop("_species", "_sex").filter("species <> old_species OR sex <> old_sex"))


def _with_fixes(history: DataFrame, fixes: DataFrame | None, how: str) -> DataFrame:
    """Stored rows beside the fix for what they recorded, in ``_new_species`` and ``_new_sex``. Fixes are few, so
    stored rows stay where they are unless there are too many fixes to send to every machine."""
    fixes = identity_fixes(history) if fixes is None else fixes
    fixes = fixes.select(*[F.col(c).alias(f"_fix_{c}") for c in ("tag", "old_species", "old_sex")],
                         F.col("species").alias("_new_species"), F.col("sex").alias("_new_sex"))
    return _recorded_identity(history).join(
        bounded_broadcast(fixes), (F.col("_tag") == F.col("_fix_tag"))
        & F.col("_old_species").eqNullSafe(F.col("_fix_old_species"))
        & F.col("_old_sex").eqNullSafe(F.col("_fix_old_sex")), how)


def identity_changes(history: DataFrame, fixes: DataFrame | None = None) -> DataFrame:
    """Captures whose species or sex disagrees with their animal's settled one, before and after."""
    return _with_fixes(history, fixes, "inner").select(
        "id", F.col("_tag").alias("tag"), F.col("_old_species").alias("old_species"),
        F.col("_new_species").alias("species"), F.col("_old_sex").alias("old_sex"), F.col("_new_sex").alias("sex"))


def with_repaired_identities(history: DataFrame, fixes: DataFrame | None = None) -> DataFrame:
    """Stored history with those species and sexes replaced; all other rows and values stay as stored."""
    changed = {c: F.when(F.col(f"_new_{c}") != F.col(f"_old_{c}"), F.col(f"_new_{c}")).otherwise(F.col(c))
               for c in ("species", "sex")}
    return _with_fixes(history, fixes, "left").withColumns(changed).select(*history.columns)


def distinct_animals_approx(history: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct tags per year and species.

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): it keeps exact hash lists while a
    group is small, so small groups are counted exactly, and switches to 2^lg_config_k
    registers when it grows (about 0.8% standard error at the default). Sketches merge in
    the partial aggregate, so a group holding a third of all rows costs one sketch per task.
    """
    rows = (history.select("yr", clean_code("species").alias("species"), clean_code("tag").alias("tag"))
            .filter(F.col("tag").isNotNull() & F.col("species").isNotNull()))
    return (rows.groupBy("yr", "species")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tag", lg_config_k)).cast("double").alias("animals")))


def weight_quantiles_approx(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per species: count of weights and approximate lower quartile, median and upper
    quartile (rank error at most n / accuracy)."""
    rows = history.select(clean_code("species").alias("species"), "wgt").filter(F.col("wgt").isNotNull())
    q = F.percentile_approx("wgt", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("species").agg(F.count("wgt").alias("n"), q.alias("_q"))
            .select("species", "n", F.col("_q")[0].alias("wgt_q1"), F.col("_q")[1].alias("wgt_median"),
                    F.col("_q")[2].alias("wgt_q3")))


def tag_edges(history: DataFrame) -> DataFrame:
    """Distinct pairs of tags recorded for one animal in one row: both ears, and each ear
    with the tag it replaced."""
    t, lt = clean_code("tag"), clean_code("ltag")
    pr, pl = clean_code("prevrt"), clean_code("prevlet")
    pairs = history.select(F.explode(F.array(
        F.struct(t.alias("a"), lt.alias("b")),
        F.struct(t.alias("a"), pr.alias("b")),
        F.struct(lt.alias("a"), pl.alias("b")),
    )).alias("_e")).select("_e.a", "_e.b")
    return (pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
            .distinct())


def tag_nodes(history: DataFrame) -> DataFrame:
    values = history.select(F.explode(F.array(
        clean_code("tag"), clean_code("ltag"), clean_code("prevrt"), clean_code("prevlet"))).alias("node"))
    return values.filter(F.col("node").isNotNull()).distinct()


def linked_tags(history: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest tag of its animal, for every tag that is linked with another one."""
    return materialize(connected_components(tag_edges(history)))


def tag_lineage(history: DataFrame) -> DataFrame:
    """Every tag with its animal (the smallest tag of its group in code-point order) and
    the number of tags in the group."""
    linked = linked_tags(history)
    alone = (tag_nodes(history).join(linked, "node", "left_anti")
             .select("node", F.col("node").alias("label")))
    labels = linked.unionByName(alone)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_tags"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("tag"), F.col("label").alias("animal"), "n_tags"))


# Plain-SQL statements of what the per-animal queries return.
_CLEAN_T = "nullif(upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), '')"
_CLEAN_S = "nullif(upper(regexp_replace(species, '^\\s+|\\s+$', '', 'g')), '')"
_CLEAN_X = "nullif(upper(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')), '')"

SPECIES_RESOLUTION_SQL = f"""
WITH v AS (
  SELECT {_CLEAN_T} AS tag, {_CLEAN_S} AS species, count(*) AS n
  FROM capture_history WHERE {_CLEAN_T} IS NOT NULL AND {_CLEAN_S} IS NOT NULL GROUP BY ALL),
t AS (SELECT tag, sum(n) AS n_votes, max(n) AS n_top, arg_max(species, n) AS top FROM v GROUP BY tag)
SELECT tag, CASE WHEN n_top * 2 > n_votes THEN top END AS species,
       CAST(n_votes AS BIGINT) AS n_votes, CAST(n_top AS BIGINT) AS n_top
FROM t
"""

SEX_RESOLUTION_SQL = f"""
WITH r AS (
  SELECT {_CLEAN_T} AS tag, {_CLEAN_X} AS sex,
         (coalesce(regexp_replace(testes, '^\\s+|\\s+$', '', 'g'), '') <> '' OR coalesce(regexp_replace(vagina, '^\\s+|\\s+$', '', 'g'), '') <> ''
          OR coalesce(regexp_replace(pregnant, '^\\s+|\\s+$', '', 'g'), '') <> '' OR coalesce(regexp_replace(nipples, '^\\s+|\\s+$', '', 'g'), '') <> ''
          OR coalesce(regexp_replace(lactation, '^\\s+|\\s+$', '', 'g'), '') <> '') AS ev
  FROM capture_history),
s AS (SELECT tag, sex, count(*) AS n, count(*) FILTER (WHERE ev) AS n_ev
      FROM r WHERE tag IS NOT NULL AND sex IS NOT NULL GROUP BY tag, sex),
t AS (SELECT tag, count(*) FILTER (WHERE n_ev > 0) AS ev_sexes, arg_max(sex, n_ev) AS ev_sex,
             sum(n) AS total, max(n) AS top_n, arg_max(sex, n) AS top FROM s GROUP BY tag)
SELECT tag,
       CASE WHEN ev_sexes = 1 THEN ev_sex WHEN ev_sexes = 0 AND top_n * 2 > total THEN top END AS sex,
       CASE WHEN ev_sexes = 1 THEN 'reproductive' WHEN ev_sexes > 1 THEN 'conflict'
            WHEN top_n * 2 > total THEN 'majority' ELSE 'unresolved' END AS basis
FROM t
"""

IDENTITY_REPAIR_SQL = f"""
WITH sp AS ({SPECIES_RESOLUTION_SQL}), sx AS ({SEX_RESOLUTION_SQL}),
h AS (SELECT id, {_CLEAN_T} AS tag, {_CLEAN_S} AS old_species, {_CLEAN_X} AS old_sex FROM capture_history),
n AS (SELECT h.id, h.tag, h.old_species,
             CASE WHEN h.old_species IS NOT NULL THEN coalesce(sp.species, h.old_species) END AS species, h.old_sex,
             CASE WHEN h.old_sex IS NOT NULL THEN coalesce(sx.sex, h.old_sex) END AS sex
      FROM h LEFT JOIN sp ON sp.tag = h.tag LEFT JOIN sx ON sx.tag = h.tag)
SELECT * FROM n WHERE species <> old_species OR sex <> old_sex
"""

TAG_LINEAGE_SQL = """
WITH RECURSIVE c AS (
  SELECT nullif(upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')), '') AS t,
         nullif(upper(regexp_replace(ltag, '^\\s+|\\s+$', '', 'g')), '') AS l,
         nullif(upper(regexp_replace(prevrt, '^\\s+|\\s+$', '', 'g')), '') AS pr,
         nullif(upper(regexp_replace(prevlet, '^\\s+|\\s+$', '', 'g')), '') AS pl
  FROM capture_history),
nodes AS (
  SELECT t AS node FROM c WHERE t IS NOT NULL UNION SELECT l FROM c WHERE l IS NOT NULL
  UNION SELECT pr FROM c WHERE pr IS NOT NULL UNION SELECT pl FROM c WHERE pl IS NOT NULL),
e AS (
  SELECT t AS a, l AS b FROM c UNION SELECT t, pr FROM c UNION SELECT l, pl FROM c),
edges AS (
  SELECT a, b FROM e WHERE a IS NOT NULL AND b IS NOT NULL
  UNION SELECT b, a FROM e WHERE a IS NOT NULL AND b IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, edges.b FROM reach r JOIN edges ON edges.a = r.other),
groups AS (SELECT node, min(other) AS animal FROM reach GROUP BY node)
SELECT node AS tag, animal, CAST(count(*) OVER (PARTITION BY animal) AS BIGINT) AS n_tags
FROM groups
"""
