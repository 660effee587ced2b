"""Census data products: the standard census extract, yearly abundance and mass,
sampling effort, unlisted species and the public archive extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.codes import clean_code
from fieldledger.functions.text import rounded_mean
from fieldledger.operators.common import bounded_broadcast
from fieldledger.schemas import CAPTURE_COLUMNS, CONTROL_PLOTS

# The species list is a fixed dimension of a few dozen codes; it is broadcast only after
# this bound is checked.
SPECIES_ROW_LIMIT = 100_000


def standard_census(df: DataFrame) -> DataFrame:
    """Regular census periods (after 6) on trapping stakes 11..77; NULLs drop."""
    return df.filter((F.col("period") > 6) & (F.col("stake") > 10) & (F.col("stake") < 78))


def on_plots(df: DataFrame, plots: Sequence[int] = CONTROL_PLOTS) -> DataFrame:
    """Rows of the given plots, the long-term controls by default."""
    return df.filter(F.col("plot").isin(list(plots)))


def census(history: DataFrame, species: DataFrame, known_only: bool = False) -> DataFrame:
    """Rodent captures of the standard census, joined to the species list.

    The capture's species is cleaned (trimmed, upper-cased) before matching; unlisted codes
    and NULL species drop. ``known_only`` also drops the unidentified-rodent codes. The
    result carries the matched code as ``species_code`` next to the stored columns.
    """
    rodents = species.filter(F.col("is_rodent") == 1)
    if known_only:
        rodents = rodents.filter(F.col("is_unknown") == 0)
    codes = bounded_broadcast(rodents.select("species_code"), SPECIES_ROW_LIMIT)
    captures = standard_census(history).withColumn("_code", clean_code("species"))
    return (captures.join(codes, captures["_code"] == codes["species_code"], "inner")
            .drop("_code"))


def control_captures(history: DataFrame, species: DataFrame) -> DataFrame:
    """Kept rows of the community products: known rodents, standard census, control plots."""
    return on_plots(census(history, species, known_only=True))


def annual_abundance(kept: DataFrame) -> DataFrame:
    """Per year and species: captures (not animals) and mean mass to one decimal.

    The mean is taken in exact decimal arithmetic and rounded half up, so it does not depend
    on summation order across partitions.
    """
    return (kept.groupBy("yr", F.col("species_code").alias("species"))
            .agg(F.count(F.lit(1)).alias("ab"), rounded_mean("wgt", 1).alias("mass")))


def sampled_periods(kept: DataFrame) -> DataFrame:
    """Distinct (yr, period) pairs that yielded a kept capture."""
    return kept.select("yr", "period").distinct()


def sampling_effort(kept: DataFrame) -> DataFrame:
    """Census periods sampled per year; a period without a kept capture is not counted."""
    return (sampled_periods(kept).groupBy("yr")
            .agg(F.count("period").alias("no_pd")))


def census_extract(history: DataFrame, species: DataFrame) -> DataFrame:
    """All rodent captures (unknown codes included) of the standard census, as stored."""
    return census(history, species).select("id", *CAPTURE_COLUMNS)


def unlisted_species(history: DataFrame, species: DataFrame) -> DataFrame:
    """Cleaned species values of history that the species list lacks (NULL included),
    with their row count and first and last year."""
    codes = bounded_broadcast(species.select("species_code"), SPECIES_ROW_LIMIT)
    cleaned = history.select(clean_code("species").alias("species"), "yr")
    missing = cleaned.join(codes, cleaned["species"] == codes["species_code"], "left_anti")
    return (missing.groupBy("species")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("yr").alias("first_yr"), F.max("yr").alias("last_yr")))


def archive_extract(history: DataFrame, before: int = 2003) -> DataFrame:
    """Captures of years before ``before``, id renamed to Record_ID, in stored column order."""
    return (history.filter(F.col("yr") < before)
            .select(F.col("id").alias("Record_ID"), *CAPTURE_COLUMNS))


def plot_abundance(history: DataFrame, species: DataFrame) -> DataFrame:
    """Rodent captures (not animals) per plot, period and species over all plots; a missing plot counts as one."""
    return (census(history, species).groupBy("plot", "period", F.col("species_code").alias("species"))
            .agg(F.count(F.lit(1)).alias("captures")))


def census_weather(history: DataFrame, species: DataFrame, hourly: DataFrame, months_before: int = 3) -> DataFrame:
    """Each month's rodent captures per species beside every station's weather of that month and the rain of
    the ``months_before`` calendar months before it.

    Both sides are summed per month first; the window then runs over a station's months only.
    """
    caught = (census(history, species).groupBy(F.col("yr").alias("year"), F.col("mo").alias("month"),
                                               F.col("species_code").alias("species"))
              .agg(F.count(F.lit(1)).alias("captures")))
    months = hourly.groupBy("station", "year", "month").agg(
        F.avg("temp_air").alias("temp_air_avg"), F.sum("precip_mm").alias("rain_mm"))
    earlier = (Window.partitionBy("station").orderBy(F.col("year") * 12 + F.col("month"))
               .rangeBetween(-months_before, -1))
    return (months.withColumn("rain_before", F.sum("rain_mm").over(earlier)).join(caught, ["year", "month"])
            .select("station", "year", "month", "species", "captures", "temp_air_avg", "rain_mm", "rain_before"))


# Plain-SQL statements of what the census products return.
_KEPT = """
SELECT h.*, s.species_code FROM capture_history h
JOIN species_list s
  ON s.species_code = nullif(upper(regexp_replace(h.species, '^\\s+|\\s+$', '', 'g')), '')
WHERE s.is_rodent = 1 AND s.is_unknown = 0 AND h.period > 6 AND h.stake > 10 AND h.stake < 78
  AND h.plot IN (2, 4, 8, 11, 12, 14, 17, 22)
"""

COMMUNITY_SUMMARY_SQL = f"""
WITH kept AS ({_KEPT}),
sums AS (
  SELECT yr, species_code AS species, count(*) AS ab,
         sum(CAST(round(wgt * 1000000) AS HUGEINT)) AS s, count(wgt) AS n
  FROM kept GROUP BY yr, species_code)
SELECT yr, species, CAST(ab AS BIGINT) AS ab,
       CASE WHEN n > 0 THEN CAST((s * 10 + n * 500000) // (n * 1000000) AS DOUBLE) / 10 END AS mass
FROM sums
"""

SAMPLED_PERIODS_SQL = f"""
WITH kept AS ({_KEPT})
SELECT DISTINCT yr, period FROM kept
"""

SAMPLING_EFFORT_SQL = f"""
WITH kept AS ({_KEPT})
SELECT yr, CAST(count(DISTINCT period) AS BIGINT) AS no_pd FROM kept GROUP BY yr
"""

CENSUS_EXTRACT_SQL = """
SELECT h.* EXCLUDE (batch_id, row_no) FROM capture_history h
JOIN species_list s
  ON s.species_code = nullif(upper(regexp_replace(h.species, '^\\s+|\\s+$', '', 'g')), '')
WHERE s.is_rodent = 1 AND h.period > 6 AND h.stake > 10 AND h.stake < 78
"""

UNLISTED_SPECIES_SQL = """
WITH c AS (
  SELECT nullif(upper(regexp_replace(species, '^\\s+|\\s+$', '', 'g')), '') AS species, yr
  FROM capture_history)
SELECT species, CAST(count(*) AS BIGINT) AS n_rows, min(yr) AS first_yr, max(yr) AS last_yr
FROM c
WHERE species IS NULL OR species NOT IN (SELECT species_code FROM species_list)
GROUP BY species
"""

ARCHIVE_EXPORT_SQL = """
SELECT id AS Record_ID, * EXCLUDE (id, batch_id, row_no) FROM capture_history WHERE yr < 2003
"""

_RODENTS = """
SELECT h.*, s.species_code FROM capture_history h
JOIN species_list s
  ON s.species_code = nullif(upper(regexp_replace(h.species, '^\\s+|\\s+$', '', 'g')), '')
WHERE s.is_rodent = 1 AND h.period > 6 AND h.stake > 10 AND h.stake < 78
"""

PLOT_ABUNDANCE_SQL = f"""
SELECT plot, period, species_code AS species, CAST(count(*) AS BIGINT) AS captures
FROM ({_RODENTS}) GROUP BY plot, period, species_code
"""

CENSUS_WEATHER_SQL = f"""
WITH c AS (SELECT yr, mo, species_code AS species, count(*) AS captures FROM ({_RODENTS}) GROUP BY ALL),
w AS (SELECT station, year, month, avg(temp_air) AS temp_air_avg, sum(precip_mm) AS rain_mm
      FROM weather_hourly GROUP BY ALL),
b AS (SELECT w.station, w.year, w.month, sum(e.rain_mm) AS rain_before
      FROM w JOIN w e ON e.station = w.station
        AND w.year * 12 + w.month - (e.year * 12 + e.month) BETWEEN 1 AND 3
      GROUP BY ALL)
SELECT w.station, w.year, w.month, c.species, CAST(c.captures AS BIGINT) AS captures, w.temp_air_avg, w.rain_mm,
       b.rain_before
FROM w JOIN c ON c.yr = w.year AND c.mo = w.month LEFT JOIN b USING (station, year, month)
"""
