"""Names kept in folder names, numbers typed by reviewers, problems without a fitting fix, and scans
that are late but on time. All rows are made up."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldledger.functions.text import typed_from_text
from fieldledger.plans.capture_ingest import error_log
from fieldledger.streaming.sensor_stream import hourly_records, sensor_stream, start_summary
from helpers import PATCH_SCHEMA, SAMPLE_SCHEMA, T0, entries_df, history_df


def test_type_suffixes_are_no_numbers(spark):
    texts = ["20d", "7F", "1e2", " 41.0 ", "41.5", "-.5", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        typed_from_text("t", T.DoubleType()), typed_from_text("t", T.IntegerType())).collect()
    assert [r[0] for r in rows] == [None, None, 100.0, 41.0, 41.5, -0.5, None, None, None]
    assert [r[1] for r in rows] == [None, None, 100, 41, None, None, None, None, None]


def test_problem_stays_in_the_log_when_another_field_was_patched(spark):
    history = history_df(spark, [{"id": 1, "period": 580, "species": "DM", "sex": "M", "tag": "123456"}])
    entry = entries_df(spark, [{"period": 586, "species": "DM", "sex": "F", "tag": "123456", "wgt": 40.0}])
    patch = spark.createDataFrame([("b1", 1, "wgt", "41", "ann", T0)], PATCH_SCHEMA)
    without = error_log(entry, history, spark.createDataFrame([], PATCH_SCHEMA)).select("error").collect()
    assert without and error_log(entry, history, patch).select("error").collect() == without


def test_early_scan_of_an_hour_is_on_time_until_the_hour_may_close(spark, tmp_path):
    def scan(hour, minute):
        at = datetime.datetime(2026, 1, 1, hour, minute)
        return (1, at, 1.0, 500.0, 500.0, at)

    source = str(tmp_path / "scans")
    (tmp_path / "scans").mkdir()
    summary = hourly_records(sensor_stream(spark, source))
    # The first hour ends at 1:00; its second scan arrives when the latest one is from 2:50.
    for scans in ([scan(0, 30)], [scan(1, 40)], [scan(2, 50)], [scan(0, 10)], [scan(9, 0)], [scan(9, 5)]):
        spark.createDataFrame(scans, SAMPLE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_summary(summary, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).filter("hour_end = timestamp'2026-01-01 01:00:00'").collect()
    assert [r["n_scans"] for r in rows] == [2]
