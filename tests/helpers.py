"""Builders of small tables for tests. All rows are invented for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from fieldledger.schemas import CAPTURE_FIELDS, CAPTURE_SCHEMA, HOURLY_COLUMNS

HISTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + list(CAPTURE_SCHEMA.fields)
    + [T.StructField("batch_id", T.StringType()), T.StructField("row_no", T.LongType())])

ENTRY_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("copy", T.IntegerType()),
     T.StructField("row_no", T.LongType())] + list(CAPTURE_SCHEMA.fields))

HOURLY_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in HOURLY_COLUMNS[:5]]
    + [T.StructField(c, T.DoubleType()) for c in HOURLY_COLUMNS[5:]])

LOGGER_SCHEMA = "station INT, file_name STRING, line_no BIGINT, line STRING"

SPECIES_SCHEMA = ("species_code STRING, scientific_name STRING, common_name STRING, taxon STRING, "
                  "is_rodent INT, is_unknown INT")

DECISION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("choice", T.StringType()), T.StructField("replacement", CAPTURE_SCHEMA),
    T.StructField("decided_by", T.StringType()), T.StructField("decided_at", T.TimestampType())])

PATCH_SCHEMA = ("batch_id STRING, row_no BIGINT, field STRING, value STRING, who STRING, "
                "made_at TIMESTAMP")

SAMPLE_SCHEMA = ("station INT, ts TIMESTAMP, rain_pulses DOUBLE, air_mv DOUBLE, rh_mv DOUBLE, "
                 "received_at TIMESTAMP")

CORRECTION_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ["dy", "mo", "yr", "period", "plot", "stake"]]
    + [T.StructField("target", T.StringType())]
    + [T.StructField(c, dict(CAPTURE_FIELDS)[c]) for c in
       ["species", "sex", "age", "reprod", "testes", "vagina", "pregnant", "nipples", "lactation",
        "hfl", "wgt", "tag", "note2", "ltag", "note3", "note4", "note5"]]
    + [T.StructField("who", T.StringType()), T.StructField("made_at", T.TimestampType())])

T0 = datetime.datetime(2027, 1, 1, 12, 0, 0)


def capture(**values) -> dict:
    row = {name: None for name, _ in CAPTURE_FIELDS}
    row.update(values)
    return row


def history_df(spark, rows: list[dict]):
    full = []
    for r in rows:
        base = {"id": None, "batch_id": None, "row_no": None, **capture()}
        base.update(r)
        full.append(base)
    return spark.createDataFrame([tuple(r[f.name] for f in HISTORY_SCHEMA) for r in full], HISTORY_SCHEMA)


def entries_df(spark, rows: list[dict]):
    full = []
    for r in rows:
        base = {"batch_id": "b1", "copy": 1, "row_no": 1, **capture()}
        base.update(r)
        full.append(base)
    return spark.createDataFrame([tuple(r[f.name] for f in ENTRY_SCHEMA) for r in full], ENTRY_SCHEMA)


def hourly_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, HOURLY_SCHEMA)


def logger_df(spark, lines: list[str], station: int = 1, file_name: str = "stn00001/f1.dat"):
    return spark.createDataFrame([(station, file_name, i + 1, line) for i, line in enumerate(lines)],
                                 LOGGER_SCHEMA)
