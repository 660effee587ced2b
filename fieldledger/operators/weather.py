"""Weather-logger lines to hourly records, and hourly records to daily and monthly summaries.

Logger download files are ragged text. A reading has seven comma-separated fields (array
id, year, day of year, HHMM, rain mm, air °C, humidity %); the daily battery record has
five, starting with 102. Parsing is one narrow projection of JVM expressions over the
lines; nothing leaves the executors until a join or an aggregate needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.calendar import (
    date_from_doy,
    logger_time,
    safe_make_date,
    utc_day,
    valid_day_of_year,
    valid_hhmm,
)
from fieldledger.functions.text import decimal_number, whole_number
from fieldledger.operators.common import bounded_broadcast, materialize
from fieldledger.operators.sensors import SENSOR_HOURLY_SQL
from fieldledger.schemas import BATTERY_ARRAY, HOURLY_COLUMNS, HOURLY_KEY

# Blanks a logger line may carry around itself and its fields: spaces, tabs, carriage returns.
_EDGE_BLANKS = r"^[ \t\r]+|[ \t\r]+$"

PREPARED_COLUMNS = ["file_name", "line_no", *HOURLY_COLUMNS]
MONTH_KEY = ["station", "year", "month"]
DAY_KEY = ["station", "year", "month", "day"]

# Touched station-months of one load are few (stations x months of a download); they are
# broadcast after this bound is checked.
TOUCHED_MONTHS_LIMIT = 1_000_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split every line once into typed candidate fields.

    Adds ``_body`` (the line without edge blanks), ``_n`` (number of fields), ``_w0``..``_w3``
    (fields 1-4 as whole numbers), ``_d4``..``_d6`` (fields 5-7 as decimals, NULL when empty)
    and ``_ok4``..``_ok6`` (field 5-7 empty or numeric). The parsed struct is produced by a
    generator, so later filters read these columns instead of re-splitting the line.
    """
    body = F.regexp_replace(F.col("line"), _EDGE_BLANKS, "")
    fields = F.split(F.regexp_replace(body, r"[ \t\r]*,[ \t\r]*", ","), ",")
    split = lines.withColumn("_body", body).withColumn("_f", fields)

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    parsed = F.struct(
        F.size("_f").alias("_n"),
        *[whole_number(field(i)).alias(f"_w{i}") for i in range(4)],
        *[F.when(field(i) == "", F.lit(None).cast("double")).otherwise(decimal_number(field(i)))
          .alias(f"_d{i}") for i in (4, 5, 6)],
        *[((field(i) == "") | decimal_number(field(i)).isNotNull()).alias(f"_ok{i}") for i in (4, 5, 6)],
    )
    return split.select(*lines.columns, "_body", F.inline(F.array(parsed)))


def _numbers_ok() -> Column:
    ok = F.col("_n") == 7
    for i in range(4):
        ok = ok & F.col(f"_w{i}").isNotNull()
    for i in (4, 5, 6):
        ok = ok & F.coalesce(F.col(f"_ok{i}"), F.lit(False))
    return ok


def battery_shape() -> Column:
    """Five fields whose first is the battery array id."""
    return (F.col("_n") == 5) & F.coalesce(F.col("_w0") == BATTERY_ARRAY, F.lit(False))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``kind``: reading, battery, empty or reject,
    plus ``reason`` (fields, number or date) for rejects."""
    df = parse_lines(lines)
    date_ok = valid_day_of_year("_w1", "_w2") & valid_hhmm("_w3")
    reason = (F.when(F.col("_n") != 7, "fields")
              .when(~_numbers_ok(), "number")
              .when(~F.coalesce(date_ok, F.lit(False)), "date"))
    kind = (F.when(F.col("_body") == "", "empty")
            .when(battery_shape(), "battery")
            .when(reason.isNull(), "reading")
            .otherwise("reject"))
    return df.withColumn("kind", kind).withColumn("reason", F.when(kind == "reject", reason))


def logger_readings(lines: DataFrame) -> DataFrame:
    """Seven-field readings typed, whatever their array id or date; other lines give nothing."""
    return (parse_lines(lines).filter(_numbers_ok())
            .select("station", "file_name", "line_no",
                    F.col("_w0").alias("array_id"), F.col("_w1").alias("yr"),
                    F.col("_w2").alias("jday"), F.col("_w3").alias("hhmm"),
                    F.col("_d4").alias("ppt"), F.col("_d5").alias("temp_air"),
                    F.col("_d6").alias("rel_humid")))


def logger_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither readings nor battery lines, or whose date or time cannot
    exist, with the reason; empty lines are ignored."""
    return (judged_lines(lines).filter(F.col("kind") == "reject")
            .select("station", "file_name", "line_no", "line", "reason"))


def valid_readings(lines: DataFrame) -> DataFrame:
    """Readings with an existing day of year and a time code 0..2400, with their date."""
    r = logger_readings(lines)
    return (r.filter(valid_day_of_year("yr", "jday") & valid_hhmm("hhmm"))
            .withColumn("logged_date", date_from_doy("yr", "jday")))


def with_soil_temp(df: DataFrame) -> DataFrame:
    """Add the soil temperature the loggers do not record, as an empty (NULL) double."""
    return df.withColumn("temp_soil", F.lit(None).cast("double"))


def hourly_layout(readings: DataFrame) -> DataFrame:
    """Readings (with logged_date and temp_soil) in the hourly table's column order: year,
    month, day, hour (= HHMM), air, humidity, soil, rain; array id and day of year drop."""
    return readings.select(
        "file_name", "line_no", "station",
        F.col("yr").alias("year"), F.month("logged_date").alias("month"),
        F.dayofmonth("logged_date").alias("day"), F.col("hhmm").alias("hour"),
        "temp_air", "rel_humid", "temp_soil", F.col("ppt").alias("precip_mm"))


def prepare_weather(lines: DataFrame) -> DataFrame:
    """Valid readings in the hourly layout: calendar date, hour = HHMM, measures reordered
    and an empty soil temperature. Repeated hours are all kept."""
    return hourly_layout(with_soil_temp(valid_readings(lines)))


def logger_timestamps(lines: DataFrame) -> DataFrame:
    """Event time of each valid reading; 2400 is midnight ending the logged day. Time codes
    with 60 or more minutes give nothing."""
    r = valid_readings(lines).filter(F.col("hhmm") % 100 < 60)
    return r.select("file_name", "line_no", "station", "logged_date",
                    logger_time("logged_date", "hhmm").alias("reading_time"))


def battery_lines(lines: DataFrame) -> DataFrame:
    """Every valid battery line with its date ``_d``, year and voltage."""
    df = parse_lines(lines)
    yr, jday, hhmm, volts = F.col("_w1"), F.col("_w2"), F.col("_w3"), F.col("_d4")
    ok = (battery_shape() & yr.isNotNull() & jday.isNotNull() & hhmm.isNotNull()
          & valid_day_of_year(yr, jday) & valid_hhmm(hhmm) & volts.isNotNull())
    return (df.filter(F.coalesce(ok, F.lit(False)))
            .select("station", "file_name", "line_no", date_from_doy(yr, jday).alias("_d"),
                    yr.alias("year"), volts.alias("volts")))


def battery_readings(lines: DataFrame) -> DataFrame:
    """One battery voltage per station and date (first by file_name, line_no), with the
    number of battery lines for that date."""
    b = battery_lines(lines)
    first = F.min(F.struct("file_name", "line_no", "volts"))
    return (b.groupBy("station", "year", F.month("_d").alias("month"), F.dayofmonth("_d").alias("day"))
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_lines"))
            .select("station", "year", "month", "day", F.col("_first.volts").alias("volts"), "n_lines"))


def station_power_alerts(lines: DataFrame, min_volts: float = 12.4) -> DataFrame:
    """Station days whose lowest battery voltage is below ``min_volts`` (``low``) or that have no battery
    line (``missing``), from a station's first battery line to the last day with one at any station."""
    days = materialize(battery_lines(lines).groupBy("station", "_d").agg(F.min("volts").alias("volts")))
    last = days.agg(F.max("_d")).first()[0]
    expected = days.groupBy("station").agg(F.min("_d").alias("_first")).select(
        "station", F.explode(F.sequence("_first", F.lit(last).cast("date"))).alias("_d"))
    status = F.when(F.col("volts").isNull(), "missing").when(F.col("volts") < min_volts, "low")
    return (expected.join(days, ["station", "_d"], "left").withColumn("status", status).filter("status IS NOT NULL")
            .select("station", F.year("_d").alias("year"), F.month("_d").alias("month"),
                    F.dayofmonth("_d").alias("day"), "status", "volts"))


def sensor_layout(sensor_hours: DataFrame) -> DataFrame:
    """Hourly sensor records under the keys of the hourly table; midnight is 2400 of the day it ends."""
    start = F.unix_seconds("hour_end") - 3600
    day = utc_day(F.timestamp_seconds(start))
    return sensor_hours.select(
        "station", F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        ((F.floor(F.pmod(start, F.lit(86_400)) / 3600) + 1) * 100).cast("int").alias("hour"),
        "temp_air", "rel_humid", "precip_mm")


def sensor_drift(prepared: DataFrame, sensor_hours: DataFrame) -> DataFrame:
    """Per station and month, the logged hours beside the same hours recomputed from raw scans.

    Means of air temperature and humidity and total rain of each source, over the hours in which both have
    the value. A growing difference shows a drifting sensor, a constant factor a wrong scale.
    """
    measures = {"air": ("temp_air", F.avg), "rh": ("rel_humid", F.avg), "rain": ("precip_mm", F.sum)}
    sources = {"logger": first_per_hour(prepared), "sensor": sensor_layout(sensor_hours)}
    logger, sensor = (df.select(*HOURLY_KEY, *[F.col(c).alias(f"{m}_{s}") for m, (c, _) in measures.items()])
                      for s, df in sources.items())
    return logger.join(sensor, HOURLY_KEY).groupBy("station", "year", "month").agg(F.count(F.lit(1)).alias("hours"), *[
        total(F.when(F.col(f"{m}_logger").isNotNull() & F.col(f"{m}_sensor").isNotNull(), F.col(f"{m}_{s}"))).alias(f"{m}_{s}")
        for m, (_, total) in measures.items() for s in sources])


def weather_gap_fill(prepared: DataFrame, sensor_hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours the hourly table lacks, from logger readings or else from the sensors' hourly records.

    ``source`` tells which; a logger row wins as a whole, its missing values included.
    """
    sensed = sensor_layout(sensor_hours).withColumn("source", F.lit("sensor"))
    logged = first_per_hour(prepared).withColumn("source", F.lit("logger")).select(*sensed.columns)
    measures = ["temp_air", "rel_humid", "precip_mm"]
    # "logger" comes before "sensor", so the smallest struct is the logger's row where there is one.
    best = (logged.unionByName(sensed).groupBy(*HOURLY_KEY).agg(F.min(F.struct("source", *measures)).alias("_w"))
            .select(*HOURLY_KEY, *[F.col(f"_w.{c}").alias(c) for c in [*measures, "source"]]))
    return best.join(hourly.select(*HOURLY_KEY), HOURLY_KEY, "left_anti")


def first_per_hour(prepared: DataFrame) -> DataFrame:
    """One reading per station hour: the one with the smallest file_name, then line_no.

    A min over a struct led by (file_name, line_no) picks the winner in the partial
    aggregate, so an hour sent many times costs one row per map task in the shuffle.
    """
    winner = F.min(F.struct("file_name", "line_no", "temp_air", "rel_humid", "temp_soil", "precip_mm"))
    return (prepared.groupBy(*HOURLY_KEY).agg(winner.alias("_w"))
            .select(*HOURLY_KEY, *[F.col(f"_w.{c}").alias(c)
                                   for c in ["temp_air", "rel_humid", "temp_soil", "precip_mm"]]))


def touched_months(prepared: DataFrame) -> DataFrame:
    """Distinct (station, year, month) of the readings of a load."""
    return prepared.select(*MONTH_KEY).distinct()


def stored_in_months(hourly: DataFrame, months: DataFrame) -> DataFrame:
    """Stored hours of the given station months only.

    The month list is broadcast after a size check, so the stored table is filtered
    map-side (and partition-pruned when stored partitioned by month) instead of shuffled.
    """
    return hourly.join(bounded_broadcast(months, TOUCHED_MONTHS_LIMIT), MONTH_KEY, "left_semi")


def new_hour_readings(prepared: DataFrame, hourly: DataFrame) -> DataFrame:
    """Prepared readings whose station hour no stored row holds; a stored row always wins."""
    stored = stored_in_months(hourly, touched_months(prepared)).select(*HOURLY_KEY)
    return prepared.join(stored, HOURLY_KEY, "left_anti").select(*prepared.columns)


def new_hours(prepared: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows to append to the hourly table: one per unseen station hour."""
    return first_per_hour(new_hour_readings(prepared, hourly)).select(*HOURLY_COLUMNS)


def hour_conflicts(prepared: DataFrame, hourly: DataFrame) -> DataFrame:
    """Station hours given by two or more readings, how many differing versions they hold
    and whether the hour is already stored."""
    version = F.struct("temp_air", "rel_humid", "precip_mm")
    repeats = (prepared.groupBy(*HOURLY_KEY)
               .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(version).alias("n_versions"))
               .filter(F.col("n_lines") >= 2))
    stored = (stored_in_months(hourly, touched_months(prepared)).select(*HOURLY_KEY).distinct()
              .withColumn("stored", F.lit(True)))
    return (repeats.join(stored, HOURLY_KEY, "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))


def _summary(hourly: DataFrame, keys: list[str], total_name: str = "total_precipitation") -> DataFrame:
    measures = [("temp_air", "temp_air"), ("rel_humid", "rh"), ("temp_soil", "temp_soil")]
    aggs = []
    for col, prefix in measures:
        aggs += [F.avg(col).alias(f"{prefix}_avg"), F.max(col).alias(f"{prefix}_max"),
                 F.min(col).alias(f"{prefix}_min")]
    aggs.append(F.sum("precip_mm").alias(total_name))
    return hourly.groupBy(*keys).agg(*aggs)


def daily_weather(hourly: DataFrame) -> DataFrame:
    """Per station day: mean, max and min of air, humidity and soil, and total rain.
    Every stored row counts; hour 2400 counts in the day it is stored under."""
    return _summary(hourly, DAY_KEY)


def monthly_weather(hourly: DataFrame) -> DataFrame:
    """Per station month, from the hourly rows themselves (not from daily means)."""
    return _summary(hourly, MONTH_KEY)


def refreshed_daily(prepared: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily summaries of every station month a load touches, over the stored hours plus
    the hours the load adds."""
    months = touched_months(prepared)
    hours = stored_in_months(hourly, months).select(*HOURLY_COLUMNS).unionByName(new_hours(prepared, hourly))
    return daily_weather(hours)


def refreshed_monthly(prepared: DataFrame, hourly: DataFrame) -> DataFrame:
    """Monthly summaries of the station months a load touches, after the load."""
    months = touched_months(prepared)
    hours = stored_in_months(hourly, months).select(*HOURLY_COLUMNS).unionByName(new_hours(prepared, hourly))
    return monthly_weather(hours)


def key_violations(df: DataFrame, keys: list[str] = HOURLY_KEY) -> DataFrame:
    """Key values held by two or more rows or with a NULL part, for a table that declares
    no primary key; ``n_versions`` counts the distinct rows among them."""
    version = F.struct(*df.columns)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.withColumn("_null_key", any_null)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"),
                 F.max("_null_key").alias("_null_key"))
            .filter((F.col("n_rows") >= 2) | F.col("_null_key"))
            .drop("_null_key"))


FULL_HOURS = list(range(100, 2401, 100))


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Station days between each station's first and last stored day with fewer than 24 of
    the hours 100..2400 stored (0 for a day with no rows)."""
    dated = (hourly.withColumn("_date", safe_make_date("year", "month", "day"))
             .filter(F.col("_date").isNotNull()))
    counts = (dated.filter(F.col("hour").isin(FULL_HOURS))
              .groupBy("station", "_date").agg(F.count_distinct("hour").alias("n_hours")))
    spans = dated.groupBy("station").agg(F.min("_date").alias("_first"), F.max("_date").alias("_last"))
    days = spans.select("station", F.explode(F.sequence("_first", "_last")).alias("_date"))
    return (days.join(counts, ["station", "_date"], "left")
            .withColumn("n_hours", F.coalesce(F.col("n_hours"), F.lit(0)).cast("long"))
            .filter(F.col("n_hours") < 24)
            .select("station", F.year("_date").alias("year"), F.month("_date").alias("month"),
                    F.dayofmonth("_date").alias("day"), "n_hours"))


# Plain-SQL statements of what the logger and weather queries return.
_PARSED = r"""
parsed AS (
  SELECT station, file_name, line_no, line, body, f, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(TRY_CAST(f[1] AS DOUBLE) AS INTEGER) END AS w1,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(TRY_CAST(f[2] AS DOUBLE) AS INTEGER) END AS w2,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(TRY_CAST(f[3] AS DOUBLE) AS INTEGER) END AS w3,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(TRY_CAST(f[4] AS DOUBLE) AS INTEGER) END AS w4,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f[5] AS DOUBLE) END AS d5,
         CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f[6] AS DOUBLE) END AS d6,
         CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f[7] AS DOUBLE) END AS d7,
         f[5] = '' OR regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ok5,
         f[6] = '' OR regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ok6,
         f[7] = '' OR regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ok7
  FROM (SELECT *, list_transform(string_split(body, ','),
                                 lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS f
        FROM (SELECT *, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body
              FROM logger_lines))),
readings AS (
  SELECT station, file_name, line_no, w1 AS array_id, w2 AS yr, w3 AS jday, w4 AS hhmm,
         d5 AS ppt, d6 AS temp_air, d7 AS rel_humid
  FROM parsed
  WHERE n = 7 AND w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL AND w4 IS NOT NULL
    AND ok5 AND ok6 AND ok7),
valid AS (
  SELECT *, CAST(make_date(yr, 1, 1) + (jday - 1) AS DATE) AS logged_date FROM readings
  WHERE yr BETWEEN 1 AND 9999 AND hhmm BETWEEN 0 AND 2400
    AND (jday BETWEEN 1 AND 365
         OR (jday = 366 AND ((yr % 4 = 0 AND yr % 100 <> 0) OR yr % 400 = 0)))),
prepared AS (
  SELECT file_name, line_no, station, yr AS year, CAST(month(logged_date) AS INTEGER) AS month,
         CAST(day(logged_date) AS INTEGER) AS day, hhmm AS hour, temp_air, rel_humid,
         CAST(NULL AS DOUBLE) AS temp_soil, ppt AS precip_mm
  FROM valid)
"""

LOGGER_READINGS_SQL = f"WITH {_PARSED} SELECT * FROM readings"

PREPARED_WEATHER_SQL = f"WITH {_PARSED} SELECT * FROM prepared"

LOGGER_REJECTS_SQL = f"""
WITH {_PARSED}
SELECT station, file_name, line_no, line,
       CASE WHEN n <> 7 THEN 'fields'
            WHEN NOT (w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL AND w4 IS NOT NULL
                      AND ok5 AND ok6 AND ok7) THEN 'number'
            ELSE 'date' END AS reason
FROM parsed
WHERE body <> ''
  AND NOT (n = 5 AND coalesce(w1 = 102, false))
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.file_name = parsed.file_name AND v.line_no = parsed.line_no)
"""

LOGGER_TIMESTAMPS_SQL = f"""
WITH {_PARSED}
SELECT file_name, line_no, station, logged_date,
       make_timestamptz(epoch_us(CAST(logged_date AS TIMESTAMP))
                        + CAST(hhmm // 100 AS BIGINT) * 3600000000
                        + CAST(hhmm % 100 AS BIGINT) * 60000000) AS reading_time
FROM valid WHERE hhmm % 100 < 60
"""

_BATTERY = """
b AS (
  SELECT station, file_name, line_no, w2 AS year,
         CAST(make_date(w2, 1, 1) + (w3 - 1) AS DATE) AS d, d5 AS volts
  FROM parsed
  WHERE n = 5 AND w1 = 102 AND w2 IS NOT NULL AND w3 IS NOT NULL AND w4 IS NOT NULL AND d5 IS NOT NULL
    AND w2 BETWEEN 1 AND 9999 AND w4 BETWEEN 0 AND 2400
    AND (w3 BETWEEN 1 AND 365 OR (w3 = 366 AND ((w2 % 4 = 0 AND w2 % 100 <> 0) OR w2 % 400 = 0))))
"""

BATTERY_READINGS_SQL = f"""
WITH {_PARSED}, {_BATTERY}
SELECT station, year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       arg_min(volts, file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS volts,
       CAST(count(*) AS BIGINT) AS n_lines
FROM b GROUP BY station, year, month(d), day(d)
"""

STATION_POWER_ALERTS_SQL = f"""
WITH {_PARSED}, {_BATTERY},
v AS (SELECT station, d, min(volts) AS volts FROM b GROUP BY station, d),
e AS (SELECT station, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM v), INTERVAL 1 DAY)) AS DATE) AS d
      FROM v GROUP BY station)
SELECT station, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CASE WHEN volts IS NULL THEN 'missing' ELSE 'low' END AS status, volts
FROM e LEFT JOIN v USING (station, d) WHERE volts IS NULL OR volts < 12.4
"""

NEW_WEATHER_HOURS_SQL = f"""
WITH {_PARSED}
SELECT * FROM prepared p
WHERE NOT EXISTS (SELECT 1 FROM weather_hourly h
                  WHERE h.station = p.station AND h.year = p.year AND h.month = p.month
                    AND h.day = p.day AND h.hour = p.hour)
"""

_ADDED = """
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY station, year, month, day, hour
                               ORDER BY file_name COLLATE "C", line_no) AS rk
  FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM weather_hourly h
                    WHERE h.station = p.station AND h.year = p.year AND h.month = p.month
                      AND h.day = p.day AND h.hour = p.hour)),
added AS (
  SELECT station, year, month, day, hour, temp_air, rel_humid, temp_soil, precip_mm
  FROM fresh WHERE rk = 1)
"""

WEATHER_INGEST_SQL = f"WITH {_PARSED}, {_ADDED} SELECT * FROM added"

WEATHER_GAP_FILL_SQL = f"""
WITH logger AS ({WEATHER_INGEST_SQL}), sensor AS ({SENSOR_HOURLY_SQL}),
begun AS (SELECT *, hour_end - INTERVAL 1 HOUR AS t FROM sensor),
s AS (SELECT station, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
             CAST(day(t) AS INTEGER) AS day, CAST((hour(t) + 1) * 100 AS INTEGER) AS hour,
             temp_air, rel_humid, precip_mm
      FROM begun)
SELECT station, year, month, day, hour, temp_air, rel_humid, precip_mm, 'logger' AS source FROM logger
UNION ALL
SELECT *, 'sensor' AS source FROM s
  ANTI JOIN weather_hourly USING (station, year, month, day, hour)
  ANTI JOIN logger USING (station, year, month, day, hour)
"""

WEATHER_HOUR_CONFLICTS_SQL = f"""
WITH {_PARSED}
SELECT station, year, month, day, hour, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT struct_pack(temp_air, rel_humid, precip_mm)) AS BIGINT) AS n_versions,
       EXISTS (SELECT 1 FROM weather_hourly h
               WHERE h.station = p.station AND h.year = p.year AND h.month = p.month
                 AND h.day = p.day AND h.hour = p.hour) AS stored
FROM prepared p
GROUP BY station, year, month, day, hour
HAVING count(*) >= 2
"""

_SUMMARY_COLUMNS = """
avg(temp_air) AS temp_air_avg, max(temp_air) AS temp_air_max, min(temp_air) AS temp_air_min,
avg(rel_humid) AS rh_avg, max(rel_humid) AS rh_max, min(rel_humid) AS rh_min,
avg(temp_soil) AS temp_soil_avg, max(temp_soil) AS temp_soil_max, min(temp_soil) AS temp_soil_min,
sum(precip_mm) AS total_precipitation
"""

DAILY_WEATHER_SQL = f"""
SELECT station, year, month, day, {_SUMMARY_COLUMNS}
FROM weather_hourly GROUP BY station, year, month, day
"""

MONTHLY_WEATHER_SQL = f"""
SELECT station, year, month, {_SUMMARY_COLUMNS}
FROM weather_hourly GROUP BY station, year, month
"""

WEATHER_ROLLUP_REFRESH_SQL = f"""
WITH {_PARSED}, {_ADDED},
touched AS (SELECT DISTINCT station, year, month FROM prepared),
hours AS (
  SELECT * FROM weather_hourly
  UNION ALL
  SELECT * FROM added)
SELECT station, year, month, day, {_SUMMARY_COLUMNS}
FROM hours JOIN touched USING (station, year, month)
GROUP BY station, year, month, day
"""

KEY_VIOLATIONS_SQL = """
SELECT station, year, month, day, hour, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT struct_pack(station, year, month, day, hour, temp_air, rel_humid,
                                       temp_soil, precip_mm)) AS BIGINT) AS n_versions
FROM weather_hourly
GROUP BY station, year, month, day, hour
HAVING count(*) >= 2 OR station IS NULL OR year IS NULL OR month IS NULL OR day IS NULL
    OR hour IS NULL
"""

MISSING_HOURS_SQL = """
WITH dated AS (
  SELECT station, hour, TRY_CAST(make_date(year, month, day) AS DATE) AS d
  FROM weather_hourly
  WHERE month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND year BETWEEN 1 AND 9999
    AND day <= day(last_day(make_date(year, month, 1)))),
spans AS (SELECT station, min(d) AS d0, max(d) AS d1 FROM dated GROUP BY station),
days AS (
  SELECT station, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
counts AS (
  SELECT station, d, count(DISTINCT hour) AS n FROM dated
  WHERE hour IN (100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1100, 1200, 1300, 1400,
                 1500, 1600, 1700, 1800, 1900, 2000, 2100, 2200, 2300, 2400)
  GROUP BY station, d)
SELECT days.station, CAST(year(days.d) AS INTEGER) AS year, CAST(month(days.d) AS INTEGER) AS month,
       CAST(day(days.d) AS INTEGER) AS day, CAST(coalesce(n, 0) AS BIGINT) AS n_hours
FROM days LEFT JOIN counts USING (station, d)
WHERE coalesce(n, 0) < 24
"""

SENSOR_DRIFT_SQL = f"""
WITH {_PARSED},
l AS (SELECT * FROM prepared
      QUALIFY row_number() OVER (PARTITION BY station, year, month, day, hour ORDER BY file_name COLLATE "C", line_no) = 1),
s AS (SELECT *, hour_end - INTERVAL 1 HOUR AS began FROM ({SENSOR_HOURLY_SQL})),
b AS (
  SELECT l.station, l.year, l.month, l.temp_air AS a1, s.temp_air AS a2, l.rel_humid AS h1, s.rel_humid AS h2,
         l.precip_mm AS r1, s.precip_mm AS r2
  FROM l JOIN s ON s.station = l.station AND year(began) = l.year AND month(began) = l.month AND day(began) = l.day
    AND (hour(began) + 1) * 100 = l.hour)
SELECT station, year, month, CAST(count(*) AS BIGINT) AS hours,
       avg(a1) FILTER (a2 IS NOT NULL) AS air_logger, avg(a2) FILTER (a1 IS NOT NULL) AS air_sensor,
       avg(h1) FILTER (h2 IS NOT NULL) AS rh_logger, avg(h2) FILTER (h1 IS NOT NULL) AS rh_sensor,
       sum(r1) FILTER (r2 IS NOT NULL) AS rain_logger, sum(r2) FILTER (r1 IS NOT NULL) AS rain_sensor
FROM b GROUP BY station, year, month
"""
