"""Jobs with side effects: the weather ingest (batch and streaming), file round trips,
exports and appends. Every run writes under a fresh pytest folder."""

from __future__ import annotations

import datetime
import glob
import os
import time

import pytest

from fieldledger.operators import weather
from fieldledger.sources.tables import read_table
from fieldledger.streaming.sensor_stream import daily_records, sensor_stream, start_summary

from helpers import entries_df, history_df


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sensor_daily_stream_restart_does_not_double_count(spark, tmp_path):
    t = datetime.datetime
    day1 = [(1, t(2026, 1, 1, h), 1.0, 500.0, 500.0, t(2026, 1, 1, h, 1)) for h in range(0, 24, 6)]
    day2 = [(1, t(2026, 1, 2, h), 2.0, 600.0, 400.0, t(2026, 1, 2, h, 1)) for h in range(0, 24, 6)]
    # A day closes once scans from 48 hours after its end show that late ones had their day to arrive.
    day5 = [(1, t(2026, 1, 5, 12), 0.0, 600.0, 400.0, t(2026, 1, 5, 12, 1))]
    schema = "station int, ts timestamp, rain_pulses double, air_mv double, rh_mv double, received_at timestamp"
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(day1 + day1[:1], schema).coalesce(1).write.mode("append").parquet(src)
    start_summary(daily_records(sensor_stream(spark, src)), out, ckpt).awaitTermination()
    time.sleep(1.1)
    spark.createDataFrame(day2, schema).coalesce(1).write.mode("append").parquet(src)
    time.sleep(1.1)
    spark.createDataFrame(day5, schema).coalesce(1).write.mode("append").parquet(src)
    start_summary(daily_records(sensor_stream(spark, src)), out, ckpt).awaitTermination()
    got = {r.day.day: (r.n_scans, r.total_rain) for r in spark.read.parquet(out).collect()}
    assert got == {1: (4, pytest.approx(0.4)), 2: (4, pytest.approx(0.8))}


def test_append_to_history_counts_and_is_idempotent(spark, tmp_path):
    from fieldledger.plans.capture_ingest import append_to_history

    path = str(tmp_path / "history")
    history_df(spark, [{"id": 7, "batch_id": "old", "row_no": 1}]).write.parquet(path)
    e = entries_df(spark, [{"batch_id": "s1", "row_no": n} for n in (2, 1)] + [{"batch_id": "s1", "copy": 2, "row_no": 1}])
    assert append_to_history(e, path) == 2
    assert append_to_history(e, path) == 0
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [7, 8, 9]


def test_community_products_written_and_exported(spark, tmp_path, sf001):
    from fieldledger.plans.community import write_community_products

    store, export = str(tmp_path / "wh"), str(tmp_path / "export")
    history, species = read_table(spark, sf001, "capture_history"), read_table(spark, sf001, "species_list")
    abundance, effort = write_community_products(history, species, store, export)
    n = abundance.count()
    assert n > 0 and effort.count() > 0
    assert spark.read.csv(export + "/community_abundance").count() == n
    again, _ = write_community_products(history, species, store, export)
    assert again.count() == n


def test_summary_keeps_its_state_in_few_partitions(spark, tmp_path):
    at = datetime.datetime(2026, 1, 1, 1)
    schema = "station int, ts timestamp, rain_pulses double, air_mv double, rh_mv double, received_at timestamp"
    src, ckpt = str(tmp_path / "src"), tmp_path / "ckpt"
    spark.createDataFrame([(1, at, 1.0, 500.0, 500.0, at)], schema).write.parquet(src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start_summary(daily_records(sensor_stream(spark, src)), str(tmp_path / "out"), str(ckpt)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (ckpt / "state" / "0").iterdir() if p.name.isdigit()]) == 12
