"""Fixed schemas of the field tables. Files are bound to them by position, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 capture columns of a datasheet line, in datasheet order.
CAPTURE_FIELDS: list[tuple[str, T.DataType]] = [
    ("mo", T.IntegerType()),
    ("dy", T.IntegerType()),
    ("yr", T.IntegerType()),
    ("period", T.IntegerType()),
    ("plot", T.IntegerType()),
    ("note1", T.StringType()),
    ("stake", T.IntegerType()),
    ("species", T.StringType()),
    ("sex", T.StringType()),
    ("age", T.StringType()),
    ("reprod", T.StringType()),
    ("testes", T.StringType()),
    ("vagina", T.StringType()),
    ("pregnant", T.StringType()),
    ("nipples", T.StringType()),
    ("lactation", T.StringType()),
    ("hfl", T.DoubleType()),
    ("wgt", T.DoubleType()),
    ("tag", T.StringType()),
    ("note2", T.StringType()),
    ("ltag", T.StringType()),
    ("note3", T.StringType()),
    ("prevrt", T.StringType()),
    ("prevlet", T.StringType()),
    ("nestdir", T.StringType()),
    ("neststk", T.IntegerType()),
    ("note4", T.StringType()),
    ("note5", T.StringType()),
]
CAPTURE_COLUMNS: list[str] = [name for name, _ in CAPTURE_FIELDS]
CAPTURE_TYPES: dict[str, T.DataType] = dict(CAPTURE_FIELDS)
CAPTURE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CAPTURE_FIELDS])

# Coded text fields that are compared without regard to case or surrounding blanks.
# note4 is free text and is never normalised.
CODE_COLUMNS: list[str] = [
    "note1", "species", "sex", "age", "reprod", "testes", "vagina", "pregnant", "nipples",
    "lactation", "tag", "note2", "ltag", "note3", "prevrt", "prevlet", "nestdir", "note5",
]

# Columns shown to a reviewer for every tag problem, after the line key.
REVIEW_COLUMNS: list[str] = [
    "period", "plot", "stake", "species", "sex", "tag", "note2", "ltag", "note3",
]

# Values a correction replaces on every matched row.
CORRECTABLE_COLUMNS: list[str] = [
    "species", "sex", "age", "reprod", "testes", "vagina", "pregnant", "nipples", "lactation",
    "hfl", "wgt", "tag", "note2", "ltag", "note3", "note4", "note5",
]
CORRECTION_KEY: list[str] = ["dy", "mo", "yr", "period", "plot", "stake"]

# Columns that show an animal's reproductive state.
REPRODUCTIVE_COLUMNS: list[str] = ["testes", "vagina", "pregnant", "nipples", "lactation"]

HISTORY_COLUMNS: list[str] = ["id", *CAPTURE_COLUMNS, "batch_id", "row_no"]
LINE_KEY: list[str] = ["batch_id", "row_no"]

HOURLY_KEY: list[str] = ["station", "year", "month", "day", "hour"]
HOURLY_MEASURES: list[str] = ["temp_air", "rel_humid", "temp_soil", "precip_mm"]
HOURLY_COLUMNS: list[str] = [*HOURLY_KEY, *HOURLY_MEASURES]
HOURLY_FILE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("temp_air", T.DoubleType()),
    T.StructField("rel_humid", T.DoubleType()),
    T.StructField("temp_soil", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
])

# Plots of the long-term control treatment used by the community products.
CONTROL_PLOTS: tuple[int, ...] = (2, 4, 8, 11, 12, 14, 17, 22)

# Census look-back used by every tag check: 60 periods, about five years.
RECENT_PERIODS = 60

# Logger array ids: hourly readings and the daily battery record.
READING_ARRAY = 101
BATTERY_ARRAY = 102

SENSOR_SCHEMA = T.StructType([
    T.StructField("station", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("rain_pulses", T.DoubleType()),
    T.StructField("air_mv", T.DoubleType()),
    T.StructField("rh_mv", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])
